"""Words and word n-grams as the passage operators compare them."""

from __future__ import annotations

import re
import zlib

import numpy as np

WORDS = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str | None) -> list[str]:
    """Words in lower case, without punctuation."""
    return WORDS.findall(text.lower()) if text else []


def gram_hashes(words: list[str], size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(zlib.crc32, " ".join(words).encode().split(b" ")), np.uint64, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ codes[i : i + len(total)]) * MIX
        total ^= total >> np.uint64(29)
    return total
