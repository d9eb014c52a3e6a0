"""Licence notices in texts, through a positional index of their rarest words.

Every phrase that a licence cannot do without is filed under its rarest word in
the corpus. In a text only those words are looked up; each place where one
stands says where its phrase would have to start, and the phrase is checked
there word for word. A notice is found where all its phrases stand at about the
distances they have in the usual wording, so names and small edits between them
do no harm.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT = 12  # words by which the phrases of a notice may have moved against each other

# Digits, letters (A to Z in lower case) and all bytes of other alphabets make words.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@dataclass(frozen=True)
class Notice:
    """A notice in its usual wording and the phrases that must be in it."""

    label: str
    text: str
    phrases: tuple[str, ...]


# Short phrases that name a licence wherever they stand.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# The usual wording of licence notices, with the phrases that tell them from other text.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("mit", "Released under the MIT License", ("the mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "software without restriction"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use in source and binary forms", "following conditions are met"),
    ),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice(
        "gpl-3.0",
        "This work is licensed under the GNU General Public License, version 3",
        ("gnu general public license", "version 3"),
    ),
    Notice(
        "lgpl",
        "This library is licensed under the GNU Lesser General Public License",
        ("gnu lesser general public license",),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("subject to the terms of the mozilla public license", "2 0"),
    ),
    Notice("public-domain", "Released into the public domain", ("into the public domain",)),
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(LETTERS).split() if text else []


def starts_of(phrase: list[bytes], words: list[bytes]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


class PhraseIndex:
    """Phrases filed under their rarest word, with the word's place in the phrase."""

    def __init__(self, phrases: Sequence[str], notices: Sequence[Notice], idf: dict[bytes, float]):
        self.phrases = [words_of(p.encode()) for p in dict.fromkeys([*phrases, *(p for n in notices for p in n.phrases)])]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, phrase in enumerate(self.phrases):
            rarest = max(range(len(phrase)), key=lambda at: idf[phrase[at]])
            self.postings[phrase[rarest]].append((i, rarest))
        self.notices = []
        for n in notices:
            words = words_of(n.text.encode())
            parts = [words_of(p.encode()) for p in n.phrases]
            weights = [idf[w] for w in words]
            self.notices.append((n.label, words, weights, [(self.phrases.index(p), starts_of(p, words)) for p in parts]))

    def places(self, words: list[bytes]) -> dict[int, list[int]]:
        """Every place where a phrase starts, by phrase, in order."""
        found = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.postings:
                for phrase, offset in self.postings[word]:
                    start, wanted = at - offset, self.phrases[phrase]
                    if start >= 0 and words[start : start + len(wanted)] == wanted:
                        found[phrase].append(start)
        return found

    def notices_in(self, words: list[bytes], places: dict[int, list[int]]) -> Iterator[tuple[str, int, float]]:
        """Label, first word and likeness to the usual wording of each notice, its best place only."""
        for label, text, weights, parts in self.notices:
            best = None
            for start in (place - parts[0][1] for place in places.get(parts[0][0], ())):
                if all(self.near(places.get(phrase, ()), start + offset) for phrase, offset in parts[1:]):
                    around = Counter(words[max(0, start - SHIFT) : start + len(text) + SHIFT])
                    score = sum(w for word, w in zip(text, weights) if around[word]) / sum(weights)
                    if best is None or score > best[2]:
                        best = (label, max(0, start), min(1.0, score))
                    if score == 1:
                        break
            if best:
                yield best

    @staticmethod
    def near(places: Sequence[int], at: int) -> bool:
        i = bisect_left(places, at - SHIFT)
        return i < len(places) and places[i] <= at + SHIFT


def word_weights(docs: DataFrame, phrases: Sequence[str], notices: Sequence[Notice]) -> dict[bytes, float]:
    """Inverse document frequency, over all texts, of the words in the phrases and notices.

    Only counts of these words, which don't grow with the corpus, reach the driver.
    """
    vocabulary = {w for text in [*phrases, *(n.text for n in notices)] for w in words_of(text.encode())}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = Counter(), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame([(b"", texts), *seen.items()], columns=["word", "n"])

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
    n = {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((n.get(b"", 0) + 1) / (n.get(w, 0) + 1)) + 1e-9 for w in vocabulary}


def find_licences(
    docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``phrases`` (label and first word of every
    place) and ``notices`` (label, first word, and likeness to the usual wording
    from 0 to 1, one for each notice found). Texts are read whole; null and
    empty ones have no words. Every row counts, also with a repeated or null
    id; other columns are ignored, and an empty table gives an empty result.
    """
    texts = [text for _, text in phrases]
    index = PhraseIndex(texts, notices, word_weights(docs, texts, notices))
    named = [(label, index.phrases.index(words_of(text.encode()))) for label, text in phrases]

    @F.pandas_udf("n_words long, phrases array<struct<label:string,word:long>>, notices array<struct<label:string,word:long,score:double>>")
    def scan(column: pd.Series) -> pd.DataFrame:
        out = []
        for text in column:
            words = words_of(text)
            places = index.places(words)
            short = [{"label": label, "word": at} for label, phrase in named for at in places.get(phrase, ())]
            long = [dict(zip(("label", "word", "score"), n)) for n in index.notices_in(words, places)]
            out.append((len(words), short, long))
        return pd.DataFrame(out, columns=["n_words", "phrases", "notices"])

    return docs.select("doc_id", scan(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
