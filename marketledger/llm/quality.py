"""Text quality by Bradley-Terry ranking.

Each pair of a good and a bad document says that one beats the other. A logistic
loss on the difference of their features teaches a score that ranks documents, and
a quantile of the training scores separates good from bad ones. Every labelled
document takes part: tasks add up their share of each step over the stored features,
and only these sums, which have a fixed size, leave a task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketledger.llm.labels import in_fold
from marketledger.llm.text import document_words, text_bytes, windows
from marketledger.session import materialize

ACCEPTED = 0.7
PAIRS = 10_000  # at least, among the documents that a task reads together
SLOPES = np.geomspace(0.1, 10, 21)
PUNCTUATION = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def features(text: bytes, words: np.ndarray) -> np.ndarray:
    """What a text looks like: repetition, letter case, symbols and word lengths."""
    size, n = max(len(text), 1), max(len(words), 1)
    bytes_seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) / size
    lines = text.split(b"\n")
    threes = windows(words, 3)
    shares = [
        len(np.unique(words)) / n,
        len(np.unique(threes)) / max(len(threes), 1),
        np.count_nonzero(words[1:] == words[:-1]) / n,
        len(set(lines)) / len(lines),
        bytes_seen[65:91].sum(),
        bytes_seen[97:123].sum(),
        bytes_seen[48:58].sum(),
        bytes_seen[128:].sum(),
        bytes_seen[PUNCTUATION].sum(),
    ]
    sizes = [np.log1p(len(words)), np.log1p(size / n), np.log1p(len(lines)), len(zlib.compress(text, 1)) / size]
    return np.concatenate([sizes, np.sqrt(shares), np.sqrt(bytes_seen[PUNCTUATION])])


@dataclass(frozen=True)
class Ranking:
    """A linear score over standardised features and its calibration."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    slope: float = 1.0

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8)

    def rank(self, rows: np.ndarray) -> np.ndarray:
        return self.standard(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the threshold of the ranking gets ``ACCEPTED``."""
        return _logistic(self.slope * (self.rank(rows) - self.threshold) + np.log(ACCEPTED / (1 - ACCEPTED)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(features, good)`` over all ``rows``; None if there are none."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                features = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
                own = part(features, batch.column("label").to_numpy() == 1)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    found = rows.mapInArrow(sums, "sums array<double>").toArrow()["sums"].to_pylist()
    return np.sum(found, axis=0) if found else None


def _moments(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(x), good.sum()], x.sum(axis=0), (x**2).sum(axis=0), x[good].sum(axis=0)])


def _ahead(x: np.ndarray, good: np.ndarray, means: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How far good rows are ahead of bad ones, every row in at least one pair. Without
    rows of one class, its mean stands for them."""
    random = np.random.default_rng(0)
    sides = [x[random.permutation(np.flatnonzero(side))] if side.any() else mean[None] for side, mean in zip((good, ~good), means)]
    size = max(PAIRS, *map(len, sides))
    first, second = (np.resize(np.arange(len(side)), size) for side in sides)
    return sides[0][first] - sides[1][random.permutation(second)]


def _newton(x: np.ndarray, good: np.ndarray, plain: Ranking, means: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Gradient and curvature of the pairs' logistic loss, each row of ``x`` counted once."""
    ahead = _ahead(plain.standard(x), good, means)
    wins = _logistic(ahead @ weights)
    curvature = (ahead * (wins * (1 - wins))[:, None]).T @ ahead
    return np.concatenate([ahead.T @ (1 - wins), curvature.ravel()]) * (len(x) / len(ahead))


def fit_ranking(rows: DataFrame) -> Ranking:
    """Learn to rank the ``features`` of rows with ``label`` 1 above the others.

    With one class or none there is nothing to rank: every score is ``ACCEPTED``.
    """
    moments = _summed(rows, _moments)
    if moments is None or moments[1] in (0, moments[0]):
        width = len(features(b"", np.empty(0, dtype=np.uint64)))
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width))
    n, n_good = moments[:2]
    total, squares, of_good = moments[2:].reshape(3, -1)
    mean = total / n
    plain = Ranking(mean, np.sqrt(np.maximum(squares / n - mean**2, 0)) + 1e-3, np.zeros(len(mean)))
    means = plain.standard(of_good / n_good), plain.standard((total - of_good) / (n - n_good))
    weights = np.zeros(len(mean))
    for _ in range(25):  # Newton steps of the penalised logistic loss
        sums = _summed(rows, partial(_newton, plain=plain, means=means, weights=weights)) / n
        gradient = sums[: len(mean)] - 1e-3 * weights
        curvature = sums[len(mean) :].reshape(len(mean), -1) + 1e-3 * np.eye(len(mean))
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step * min(1.0, 2 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    return Ranking(plain.mean, plain.spread, weights)


def _ranks(batches: Iterator[pa.RecordBatch], ranking: Ranking) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([pa.array(ranking.rank(x))], ["rank"])


def _losses(x: np.ndarray, good: np.ndarray, tried: list[Ranking]) -> np.ndarray:
    return np.array([-np.log(np.where(good, p := r.score(x), 1 - p) + 1e-9).sum() for r in tried])


def calibrate(ranking: Ranking, rows: DataFrame) -> Ranking:
    """Set the threshold below which as many of ``rows`` lie as are labelled bad, and the
    slope with which the scores fit the labels best."""
    if not ranking.weights.any():
        return ranking
    bad_share = rows.agg(F.avg(1 - F.col("label"))).first()[0]
    ranks = rows.mapInArrow(partial(_ranks, ranking=ranking), "rank double")
    below = ranks.agg(F.percentile_approx("rank", bad_share, 100_000)).first()[0]
    above = ranks.where(F.col("rank") > below).agg(F.min("rank")).first()[0]
    edge = below if above is None else (below + above) / 2
    tried = [Ranking(ranking.mean, ranking.spread, ranking.weights, edge, slope) for slope in SLOPES]
    return tried[int(np.argmin(_summed(rows, partial(_losses, tried=tried))))]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or b"" for text in text_bytes(batch)]
        rows = [features(text, words).tolist() for text, words in zip(texts, document_words(texts))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])


def train(docs: DataFrame, labels: DataFrame, holdout: tuple[int, int]) -> Ranking:
    """Fit on all labelled documents that are not held out. Texts stay where they are
    read; their features are joined with the labels and stored."""
    known = labels.where(F.col("quality").isin(0, 1) & ~in_fold(*holdout)).groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    texts = docs.select("doc_id", "text").where(~in_fold(*holdout))
    seen = texts.mapInArrow(_features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>")
    rows = materialize(seen.join(known, "doc_id").select("features", "label"), "quality-features")
    return calibrate(fit_ranking(rows), rows)


def _scores(batches: Iterator[pa.RecordBatch], ranking: Ranking) -> Iterator[pa.RecordBatch]:
    """The batch with a last column ``quality_score``."""
    for batch in batches:
        texts = [text or b"" for text in text_bytes(batch)]
        rows = [features(text, words) for text, words in zip(texts, document_words(texts))]
        scores = ranking.score(np.array(rows)) if rows else np.empty(0)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "quality_score"])


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with ``quality_score``, 0 to 1; at least ``ACCEPTED`` means good.

    Only the text counts. NULL texts score as empty ones, and a column that is
    already called ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    schema = StructType([*docs.schema.fields, StructField("quality_score", DoubleType())])
    return docs.mapInArrow(partial(_scores, ranking=ranking), schema)


def keep_good(docs: DataFrame, labels: DataFrame, holdout: tuple[int, int] = (4, 2)) -> DataFrame:
    """The documents that the classifier accepts, all columns kept."""
    scored = score_quality(docs, train(docs, labels, holdout))
    return scored.where(F.col("quality_score") >= ACCEPTED).select(docs.columns)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """The quality of all ``documents``, learnt from three quarters of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text"), train(docs, labels, (4, 2)))
    return scored.select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"),
    )
