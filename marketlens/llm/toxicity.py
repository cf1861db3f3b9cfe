"""Toxic spans by a linear-chain conditional random field.

Labels exist for whole documents, so tokens are labelled from them first.  A word that stands in
many different surroundings in toxic documents and hardly any in clean ones is evidence, and so is
the start that many such words share; a token of a toxic document with strong evidence is a toxic
one.  Counting surroundings rather than documents keeps thousands of copies of one text from
making its words look typical.

The field then learns, from sentences with these token labels, how much each kind of evidence
weighs and how toxic tokens follow each other.  Forward and backward passes over a sentence give
every token's probability.  The probable tokens are the offending places, and a logistic regression
on their number, density and highest probability gives the document's score: one doubtful word in a
long text says little, several say much.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import settled

MAX_TRAINING_DOCS = 20_000  # half of them toxic, if there are as many
MAX_TRAINING_SENTENCES = 10_000
PREFIXES = range(3, 8)
_FEW_PLACES = 3  # evidence from fewer surroundings is not kept
_DOUBT = 5  # surroundings that every word is credited with in both kinds of documents
_STRONG = 2.5  # log odds from which a token of a toxic document counts as toxic
_TOKENS_AT_ONCE = 1_000_000
_CACHED_WORDS = 400_000
_TOKENS = re.compile(r"[^\W\d_]+|[.!?\n]")
_BREAKS = frozenset(".!?\n")


def _lowered(text: str | None) -> str:
    """``text`` in lower case, character by character where some would become two."""
    text = text or ""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower()[0] for c in text)


def _steps(odds: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Forward messages of chains, longest first, normalised at each token: (chain, token, state)."""
    toxic = np.exp(np.clip(odds, -30, 30))
    out = np.ones((*odds.shape, 2))
    state = np.full((len(odds), 2), 0.5)
    for t in range(odds.shape[1]):
        going = np.searchsorted(-lengths, -t)  # chains with more than t tokens
        state = state[:going] @ moves if t else state
        state = state * np.stack([np.ones(going), toxic[:going, t]], axis=1)
        state /= state.sum(axis=1, keepdims=True)
        out[:going, t] = state
    return out


def _turned(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every chain back to front, its padding still behind it."""
    place = np.arange(values.shape[1])
    place = np.where(place < lengths[:, None], lengths[:, None] - 1 - place, place)
    return np.take_along_axis(values, place if values.ndim == 2 else place[..., None], axis=1)


def _messages(odds: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    backward = _turned(_steps(_turned(odds, lengths), moves.T, lengths), lengths)
    return _steps(odds, moves, lengths), backward


def chain_marginals(odds: np.ndarray, moves: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """Each token's probability of being toxic, for chains in one array.

    ``odds`` holds the evidence as log odds, one row per chain; ``moves`` the non-negative factors
    for going from one state (clean, toxic) to another.  Chains of different ``lengths`` come
    longest first, and what lies behind their ends means nothing.
    """
    lengths = np.full(len(odds), odds.shape[1]) if lengths is None else lengths
    forward, backward = _messages(odds, moves, lengths)
    # Both messages hold the token's own evidence, which must count once.
    both = forward * backward
    both[..., 1] /= np.exp(np.clip(odds, -30, 30))
    return both[..., 1] / both.sum(axis=2)


def _alike(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Places of chains whose lengths differ by a factor of two at most, longest first."""
    order = np.argsort(-lengths, kind="stable")
    size = np.frexp(lengths[order])[1]
    yield from np.split(order, np.flatnonzero(np.diff(size)) + 1)


def document_signs(marginals: np.ndarray) -> list[float]:
    """A constant, and how many tokens are toxic, how dense they are and how sure the surest is."""
    toxic = marginals.sum()
    return [1.0, np.log1p(toxic), np.log1p(100 * toxic / len(marginals)), marginals.max()]


@dataclass
class ToxicityModel:
    """Evidence per word and word start, and the field's weights."""

    evidence: dict[str, float] = field(default_factory=dict)  # starts of words end in "-"
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, -6.0]))
    moves: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([-6.0, 0.0, 0.0, 0.0]))

    def looks(self, word: str) -> tuple[float, float, float]:
        """Evidence of the word, of its longest known start, and a constant."""
        start = next(
            (e for n in reversed(PREFIXES)
             if n < len(word) and (e := self.evidence.get(f"{word[:n]}-")) is not None), 0.0
        )
        return self.evidence.get(word, 0.0), start, 1.0

    def score(self, marginals: np.ndarray) -> float:
        """The probability that a document with these tokens is toxic."""
        return float(1 / (1 + np.exp(-np.dot(self.document, document_signs(marginals)))))

    def odds(self, word: str) -> float:
        return float(np.dot(self.weights, self.looks(word)))


class ToxicityScorer:
    """Scores texts with a model; keeps the odds of words it has met, up to a fixed number."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, float] = dict.fromkeys(_BREAKS, np.nan)

    def _odds(self, word: str) -> float:
        odds = self._known.get(word)
        if odds is None:
            odds = self._known[word] = self.model.odds(word)
        return odds

    def _marginals(self, odds: np.ndarray) -> np.ndarray:
        """Probabilities for a row of tokens in which NaN ends a chain."""
        out = np.zeros(len(odds))
        words = np.flatnonzero(~np.isnan(odds))
        if not len(words):
            return out
        new = np.append(True, np.diff(words) > 1)
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(words)))
        for chains in _alike(lengths):
            place, ends = np.arange(lengths[chains[0]]), lengths[chains]
            inside = place < ends[:, None]
            at = words[np.where(inside, starts[chains][:, None] + place, 0)]
            found = chain_marginals(np.where(inside, odds[at], 0.0), self.model.moves, ends)
            out[at[inside]] = found[inside]
        return out

    def scores(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text the probability of every token (0 at sentence ends)."""
        held: list[np.ndarray] = []
        waiting = 0
        for text in texts:
            if len(self._known) > _CACHED_WORDS:
                self._forget()
            tokens = _TOKENS.findall(_lowered(text))
            # A sentence end behind every text keeps texts apart.
            held.append(np.fromiter(map(self._odds, [*tokens, "."]), np.float64, len(tokens) + 1))
            waiting += len(tokens)
            if waiting > _TOKENS_AT_ONCE:
                yield from self._flush(held)
                held, waiting = [], 0
        if held:
            yield from self._flush(held)

    def _flush(self, held: list[np.ndarray]) -> list[np.ndarray]:
        return np.split(self._marginals(np.concatenate(held)), np.cumsum([len(h) for h in held])[:-1])


def toxic_places(text: str, marginals: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Start and end (code points) of the tokens whose probability reaches ``threshold``."""
    hits = set(np.flatnonzero(marginals >= threshold).tolist())
    return [m.span() for i, m in enumerate(_TOKENS.finditer(_lowered(text))) if i in hits]


def _evidence(sample: DataFrame) -> dict[str, float]:
    """Log odds of words, by the number of different words they follow, and of word starts, by the
    number of different words that have them."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    places = (
        sample.select("toxic", words.alias("words"))
        .select("toxic", "words", F.posexplode("words").alias("at", "word"))
        .select("toxic", "word", F.get("words", F.col("at") - 1).alias("previous"))
        .distinct()
    )
    by_word = settled(places.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    ))
    total = by_word.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return {}
    starts = by_word.select("toxic", "clean", F.explode(F.array(*[
        F.when(F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("-"))) for n in PREFIXES
    ])).alias("word")).where("word IS NOT NULL").groupBy("word").agg(
        F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("clean") > 0).alias("clean")
    )
    ratio, found = total[0] / total[1], {}
    for table in (by_word.select("word", "toxic", "clean"), starts):
        frequent = table.where(f"toxic + clean >= {_FEW_PLACES}").orderBy("word")
        for word, toxic, clean in frequent.toLocalIterator():
            found[word] = float(
                np.log((toxic + _DOUBT * ratio) / (clean + _DOUBT) / ratio)
            )
    return found


def _fit_field(model: ToxicityModel, sentences: list[tuple[int, str]], steps: int = 60) -> None:
    """Maximise the likelihood of the token labels of ``sentences`` (document label, text)."""
    rows = []
    for toxic, sentence in sentences:
        looks = np.array([model.looks(w) for w in _TOKENS.findall(sentence)])
        if len(looks):
            rows.append((looks, (looks[:, :2].max(axis=1) >= _STRONG) & bool(toxic)))
    sizes = np.array([len(looks) for looks, _ in rows])
    tokens, batches = sizes.sum(), []
    for chains in _alike(sizes) if len(rows) else ():
        lengths = sizes[chains]
        looks, labels = np.zeros((len(chains), lengths[0], 3)), np.zeros((len(chains), lengths[0]), int)
        for i, chain in enumerate(chains):
            looks[i, :lengths[i]], labels[i, :lengths[i]] = rows[chain]
        batches.append((looks, labels, lengths, np.arange(lengths[0]) < lengths[:, None]))
    weights, moves = np.array([1.0, 1.0, -3.0]), np.zeros((2, 2))
    speed = [np.zeros(3), np.zeros((2, 2))]
    for _ in range(steps):
        slope, turn = -1e-4 * weights, -1e-3 * moves
        for looks, labels, lengths, inside in batches:
            odds, factors = looks @ weights, np.exp(moves)
            wrong = (labels - chain_marginals(odds, factors, lengths)) * inside
            slope = slope + np.einsum("st,stf->f", wrong, looks) / tokens
            forward, backward = _messages(odds, factors, lengths)
            pairs = forward[:, :-1, :, None] * factors * backward[:, 1:, None, :]
            pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True))[inside[:, 1:]]
            seen = np.bincount((labels[:, :-1] * 2 + labels[:, 1:])[inside[:, 1:]], minlength=4)
            turn = turn + (seen.reshape(2, 2) - pairs.sum(axis=0)) / tokens
        for value, change, past in ((weights, slope, speed[0]), (moves, turn, speed[1])):
            past += change**2
            value += 0.3 * change / np.sqrt(past + 1e-12)
    model.weights, model.moves = weights, np.exp(moves)


def _fit_documents(model: ToxicityModel, sample: DataFrame, shares: dict[int, float]) -> None:
    """Fit the document score on the sample, each kind of document weighted as often as it occurs."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def signs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(shared.value)
        for frame in frames:
            found = [document_signs(m) for m in scorer.scores(list(frame["text"]))]
            yield pd.DataFrame({"toxic": frame["toxic"].to_numpy(), "signs": found})

    rows = sample.mapInPandas(signs, "toxic int, signs array<double>").collect()
    x, y = np.array([r.signs for r in rows]), np.array([r.toxic for r in rows], float)
    often = np.array([1 / shares[r.toxic] for r in rows])
    often /= often.mean()
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (often * (y - p)) - 0.1 * weights
        bend = (x * (often * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights += np.linalg.solve(bend, slope)
    model.document = weights


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS,
                       max_sentences: int = MAX_TRAINING_SENTENCES) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``max_docs`` labelled documents are read, chosen by a hash of their id, and at most
    ``max_sentences`` of their sentences.  A document labelled twice is toxic if one label says so.
    Without documents of both kinds the model finds nothing toxic.
    """
    known = settled(labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")))
    n = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    shares = {
        1: min(1.0, max_docs / 2 / n.get(1, 1)),
        0: min(1.0, (max_docs - min(n.get(1, 0), max_docs / 2)) / n.get(0, 1)),
    }
    chosen = known.where(place < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]) * 1_000_000)
    # The chosen ids are few by construction, so the texts stay where they are.
    sample = settled(
        docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    )
    model = ToxicityModel(evidence=_evidence(sample))
    if model.evidence:
        split = sample.select("toxic", F.explode(F.split(F.lower("text"), r"[.!?\n]")).alias("s"))
        mixed = Window.partitionBy("toxic").orderBy(F.xxhash64("s"), "s")
        picked = split.where("length(s) > 2").distinct().withColumn("at", F.row_number().over(mixed))
        _fit_field(model, [tuple(r) for r in picked.where(F.col("at") <= max_sentences // 2).select(
            "toxic", "s").collect()])
        _fit_documents(model, sample, shares)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> Column:
    """A struct column for the ``text`` of ``docs``: ``score`` (0 to 1) and the toxic ``places``.

    Null texts and texts without words score as texts without evidence do, near 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, places array<struct<start:int,end:int>>")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(shared.value)
        for texts in batches:
            scores, places = [], []
            for text, marginals in zip(texts, scorer.scores(list(texts))):
                scores.append(shared.value.score(marginals))
                any_toxic = marginals.max() >= threshold
                found = toxic_places(text, marginals, threshold) if any_toxic else []
                places.append([{"start": s, "end": e} for s, e in found])
            yield pd.DataFrame({"score": scores, "places": places})

    return of_batches(F.col("text"))
