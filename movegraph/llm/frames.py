"""Rows that a task makes text by text, handed on in large batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def in_batches(parts: Iterable[dict[str, np.ndarray]], rows: int = 1 << 18) -> Iterator[pd.DataFrame]:
    """Join small column sets into frames of about ``rows`` rows: each frame costs Spark a transfer."""
    held: list[dict[str, np.ndarray]] = []
    size = 0
    for part in parts:
        held.append(part)
        size += len(next(iter(part.values())))
        if size >= rows:
            yield pd.DataFrame({c: np.concatenate([p[c] for p in held]) for c in held[0]})
            held, size = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([p[c] for p in held]) for c in held[0]})
