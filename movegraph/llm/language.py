"""Language identification, words first.

A known word scores by its log frequency in each language. An unseen word
falls back to its longest character n-grams that are known, and from there to
ever shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
UNDETERMINED = "und"
RESULT = "lang string, score double"


def words_of(text: str | None) -> list[str]:
    """Words in lower case; number signs such as ½ or Ⅷ alone are none."""
    return [w for w in LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of the word with its ends marked; single characters without."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words (kind 0) and of n-grams of each size, by language.

    ``unseen`` holds what a term that a language lacks scores there, by kind;
    each term keeps only how much more it scores in the languages that have it.
    """

    languages: tuple[str, ...]
    terms: tuple[dict[str, int], ...]  # by kind, with each term's row
    unseen: np.ndarray
    starts: np.ndarray  # where a row's languages begin
    langs: np.ndarray
    more: np.ndarray

    def scores(self, words: np.ndarray) -> np.ndarray:
        """A row of log frequencies for each word: its own, or the mean over its longest known n-grams."""
        rows: list[int] = []
        sizes, kinds = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            if word in self.terms[0]:
                rows.append(self.terms[0][word])
                sizes[i] = 1
                continue
            for size in range(LONGEST_GRAM, 0, -1):
                known = [self.terms[size][g] for g in grams(word, size) if g in self.terms[size]]
                if known:
                    rows += known
                    sizes[i], kinds[i] = len(known), size
                    break
        found = np.where(sizes[:, None] > 0, self.unseen[kinds], 0.0)
        row, of = np.array(rows, np.int64), np.repeat(np.arange(len(words)), sizes)
        counts = self.starts[row + 1] - self.starts[row]
        at = np.arange(counts.sum()) + np.repeat(self.starts[row] - np.cumsum(counts) + counts, counts)
        cell = np.repeat(of, counts) * len(self.languages) + self.langs[at]
        return found + np.bincount(cell, self.more[at] / np.repeat(sizes[of], counts), found.size).reshape(found.shape)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and its posterior."""
        parts = [words_of(t) if self.languages else [] for t in texts]
        codes, unique = pd.factorize(np.array([w for words in parts for w in words], object))
        if not len(codes):
            return [(UNDETERMINED, 0.0)] * len(texts)
        of, logs = np.repeat(np.arange(len(parts)), [len(words) for words in parts]), self.scores(unique)
        total = np.stack([np.bincount(of, column[codes], len(parts)) for column in logs.T], axis=1)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [(self.languages[b], s) if words else (UNDETERMINED, 0.0) for words, b, s in zip(parts, best.tolist(), score.tolist())]


def together(texts: pd.Series, characters: int = 1 << 21) -> Iterator[list[str | None]]:
    """Whole texts in lists of about so many characters, to bound the memory their words take."""
    held: list[str | None] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of ``lang, kind, term, n``: words (kind 0) and n-grams of each size."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            words: Counter[str] = Counter()
            for text in texts:
                words.update(words_of(text))
            found = [(lang, 0, w, n) for w, n in words.items()]
            for size in range(1, LONGEST_GRAM + 1):
                parts: Counter[str] = Counter()
                for w, n in words.items():
                    for g in grams(w, size):
                        parts[g] += n
                found += [(lang, size, g, n) for g, n in parts.items()]
            yield pd.DataFrame(found, columns=["lang", "kind", "term", "n"])


def learn_languages(labelled: DataFrame, sample: int = 2_000, vocabulary: int = 30_000, most_terms: int = 3_000_000) -> LanguageModel:
    """Learn from rows of ``text, lang``; rows without either are left out.

    About ``sample`` whole texts of each language are drawn by a hash of the
    text, and the ``vocabulary`` most frequent words, and n-grams of each size,
    of each language are kept; fewer where all languages together would exceed
    ``most_terms``. These bound the model whatever the input. Repeated rows
    count each time. An empty table gives a model without languages.
    """
    rows = labelled.filter("lang is not null and text is not null").select("text", "lang")
    sizes = labelled.filter("lang is not null").groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(float(1 << 30)) * F.lit(sample) / F.col("size")
    terms = (
        rows.join(sizes, "lang")
        .filter(drawn)
        .select("lang", "text")
        .mapInPandas(_count_terms, "lang string, kind int, term string, n long")
        .groupBy("lang", "kind", "term")
        .agg(F.sum("n").alias("n"))
    )
    each = min(vocabulary, most_terms // (LONGEST_GRAM + 1) // max(1, sizes.count()))
    by_count = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "term")
    kept = terms.withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= each).toArrow()
    languages = sorted(set(kept["lang"].to_pylist()))
    lang = np.searchsorted(languages, kept["lang"].to_pylist()) if languages else np.zeros(0, np.int64)
    kind, n = kept["kind"].to_numpy(), kept["n"].to_numpy()
    index: tuple[dict[str, int], ...] = tuple({} for _ in range(LONGEST_GRAM + 1))
    row, found = np.zeros(len(n), np.int64), 0
    for i, (size, term) in enumerate(zip(kind.tolist(), kept["term"].to_pylist())):
        row[i] = index[size].setdefault(term, found)
        found += row[i] == found
    # Half a count for every term that a language lacks.
    distinct = np.array([[len(terms)] for terms in index])
    total = np.bincount(kind * len(languages) + lang, n, (LONGEST_GRAM + 1) * len(languages)).reshape(LONGEST_GRAM + 1, -1)
    order = np.argsort(row, kind="stable")
    starts = np.searchsorted(row[order], np.arange(found + 1))
    unseen = np.log(0.5 / np.maximum(total + 0.5 * distinct, 0.5))
    return LanguageModel(tuple(languages), index, unseen, starts, lang[order], np.log(2 * n[order] + 1))


def identify(docs: DataFrame, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for the ``text`` of ``docs``.

    Null texts and texts without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([r for part in together(texts) for r in shared.value.predict(part)], columns=["lang", "score"])

    # So marked, Spark does not run the model again for a filter on its result.
    return run.asNondeterministic()(F.col("text"))
