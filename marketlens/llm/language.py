"""Language identification by word frequency, with character n-grams for unseen words.

A word that the training texts contain is scored by its log frequency in each language.  A word
they don't contain is scored by the longest character n-grams of it that are known, so the model
falls back step by step from five characters to one.  A text gets the language with the highest
sum over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import settled

UNDETERMINED = "und"
LONGEST_GRAM = 5
MAX_TRAINING_DOCS = 20_000
MIN_COUNT = 5  # words and n-grams that the training texts hold less often are not kept
SURER = 1.2  # times the score of a mere guess that a kept text reaches
_CACHED_WORDS = 400_000
_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def grams_of(word: str, n: int) -> list[str]:
    """The character ``n``-grams of a word whose ends are marked."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of known words and n-grams; rows of ``scores`` by entry."""

    languages: list[str]
    entries: dict[str, int]  # words as they are, n-grams behind a space
    scores: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        at = self.entries.get(word)
        if at is not None:
            return self.scores[at]
        for n in range(LONGEST_GRAM, 0, -1):
            known = [i for g in grams_of(word, n) if (i := self.entries.get(f" {g}")) is not None]
            if known:
                return self.scores[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


class LanguageScorer:
    """Predicts with a model; keeps the scores of words it has met, up to a fixed number."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._table = np.zeros((1024, len(self.model.languages)), np.float32)

    def _row(self, word: str) -> int:
        row = self._rows.get(word)
        if row is None:
            row = self._rows[word] = len(self._rows)
            if row == len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
            self._table[row] = self.model.word_scores(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and the mean over the words of their probability for it (0 to 1)."""
        words = words_of(text)
        if not words or not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if len(self._rows) > _CACHED_WORDS:
            self._forget()
        rows = np.fromiter(map(self._row, words), np.int64, len(words))
        scores = self._table[rows].astype(np.float64)
        best = int(scores.sum(axis=0).argmax())
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        return self.model.languages[best], float((shares[:, best] / shares.sum(axis=1)).mean())


def _count_entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts: dict[str, Counter] = {}
        for lang, text in zip(frame["lang"], frame["text"]):
            counts.setdefault(lang, Counter()).update(words_of(text))
        for lang, words in counts.items():
            grams: Counter = Counter()
            for word, count in words.items():
                for n in range(1, LONGEST_GRAM + 1):
                    for gram in grams_of(word, n):
                        grams[f" {gram}"] += count
            for kind in (words, grams):
                yield pd.DataFrame({
                    "lang": lang, "entry": list(kind.keys()),
                    "n": np.fromiter(kind.values(), np.int64, len(kind)),
                })


def fit_language_model(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS,
                       min_count: int = MIN_COUNT) -> LanguageModel:
    """Learn from the rows of ``docs`` with a ``lang`` and a ``text``.

    At most about ``max_docs`` rows are read, picked by a hash of their text; the model keeps
    the words and n-grams that occur at least ``min_count`` times in them.  No labelled row at all gives a model
    that leaves every text undetermined.
    """
    labelled = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    total = labelled.count()
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = labelled.where(place < F.lit(1_000_000.0 * max_docs / max(total, 1)))
    counts = settled(
        sample.mapInPandas(_count_entries, "lang string, entry string, n long")
        .groupBy("entry", "lang").agg(F.sum("n").alias("n"))
    )
    is_gram = F.col("entry").startswith(" ")
    totals = {(r.lang, r.gram): (r.n, r.kinds) for r in counts.groupBy(
        "lang", is_gram.alias("gram")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    languages = sorted({lang for lang, _ in totals})
    by_entry = counts.groupBy("entry").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")
    )
    entries: dict[str, int] = {}
    rows = []
    for gram in (False, True):
        frequent = by_entry.where((is_gram == gram) & (F.col("total") >= min_count)).orderBy("entry")
        size = np.array([totals.get((x, gram), (0, 0)) for x in languages], np.float64).reshape(-1, 2)
        base = np.log(size[:, 0] + 0.5 * size[:, 1] + 1)
        for entry, _, by in frequent.toLocalIterator():
            entries[entry] = len(entries)
            rows.append(np.log([by.get(x, 0) + 0.5 for x in languages]) - base)
    scores = np.array(rows, np.float32).reshape(len(rows), len(languages))
    return LanguageModel(languages, entries, scores)


def predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    """A struct column ``lang`` and ``score`` for the ``text`` of ``docs``.

    Null texts and texts without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(shared.value)
        for texts in batches:
            found = [scorer.predict(text) for text in texts]
            yield pd.DataFrame(found, columns=["lang", "score"])

    return of_batches(F.col("text"))


def drop_undetermined(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that have a language, columns as they were."""
    return docs.where(predict_language(docs, model)["lang"] != UNDETERMINED)


def keep_languages(docs: DataFrame, model: LanguageModel, wanted: list[str] | None = None,
                   surer: float = SURER) -> DataFrame:
    """The documents in one of the ``wanted`` languages (all that the model knows by default), columns
    as they were.

    A text must score at least ``surer`` times what a guess among the model's languages would, which
    texts in a language it does not know fail to.
    """
    least = surer / max(len(model.languages), 1)
    rows = docs.select(F.struct("*").alias("_row"), "text").withColumn(
        "_found", predict_language(docs, model)
    )
    return rows.where(
        F.col("_found.lang").isin(wanted or model.languages or [None]) & (F.col("_found.score") >= least)
    ).select("_row.*")
