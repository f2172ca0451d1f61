"""Toxic passages as maximum-scoring segments of word log-odds.

Every word of the lexicon scores the log-odds of being in a toxic against a harmless
document, with a Dirichlet prior on both. A document counts once for each of its words,
since one that repeats a harmless word hundreds of times says little about that word.
All other words cost a little. A
passage is a maximal segment of such scores, and one scan finds all of them.
Extreme-value statistics say how surprising a passage's score is in a harmless
text of the same length, and the surprises of a text's passages add up to its
evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.llm.labels import in_fold, labelled_sample
from marketledger.llm.text import text_bytes
from marketledger.session import materialize

TOXIC = 0.7
SAMPLE = 10_000  # labelled documents of each class that training reads at most
PRIOR = 0.5  # pseudo-count of every word in both classes
STEM = 6  # bytes of a word that count, so that its longer forms are one word
CERTAINTY = 3.0  # standard deviations by which a word's log-odds must exceed 0
ENOUGH = 3.0  # evidence beyond this makes a text no more toxic
COPY_WORDS = 8  # training documents with the same so many smallest word hashes are copies
WORD_COST = 0.25  # what a word outside the lexicon takes from a passage's score
_SPLIT = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def tokens(text: bytes | None) -> list[bytes]:
    """The beginnings of the lower-case words, without ASCII punctuation."""
    return [word[:STEM] for word in (text or b"").lower().translate(_SPLIT).split()]


def segments(places: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a text in which the
    words at ``places`` score ``scores`` and every other word ``-WORD_COST``.

    Candidate segments wait on a list with the running score before and after each. A
    new one joins the nearest candidate that starts lower, if that one also ends lower.
    Each candidate knows its own nearest one that starts lower, so the search jumps from
    one to the next, and the scan is linear in the number of scoring words.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, score before and after, nearest lower
    total, previous = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= WORD_COST * (place - previous - 1)
        first, before, after = place, total, total + score
        total, previous = after, place
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            first, _, before, _, next_lower = found[lower]
            del found[lower:]
            lower = next_lower
        found.append((first, place, before, after, lower))
    return [(first, last, after - before) for first, last, before, after, _ in found]


@dataclass(frozen=True)
class Lexicon:
    """Word scores, the decay rate of harmless scores and the calibration."""

    words: dict[bytes, float]
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = -5.0

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Scoring passages ``(first word, last word, surprise)``: the surprise is minus the
        log of how many such segments a harmless text of this length has."""
        scores = [(i, self.words[w]) for i, w in enumerate(words) if w in self.words]
        if not scores:
            return []
        places, values = zip(*scores)
        return [(a, b, float(self.decay * s - np.log(len(words)))) for a, b, s in segments(np.array(places), np.array(values))]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -30, 30)))


def evidence(passages: list[tuple[int, int, float]]) -> float:
    """What all passages of a text say together, 0 to ``ENOUGH``: each counts by how rare
    it is in harmless texts."""
    rareness = np.exp(np.clip([surprise for *_, surprise in passages], None, ENOUGH))
    return float(min(np.log1p(rareness.sum()), ENOUGH))


def _decay(scores: np.ndarray, chances: np.ndarray) -> float:
    """The positive root of ``sum(chance * exp(root * score)) = 1``, the rate at which
    high segment scores get rare in harmless text."""
    low, high = 0.0, 1.0
    excess = lambda rate: (chances * np.exp(np.clip(rate * scores, None, 500))).sum() - 1
    while excess(high) < 0 and high < 1e3:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[bytes, list[int]] = {}  # harmless and toxic documents, places in harmless ones
        for text, label in zip(text_bytes(batch), batch.column("label").to_pylist()):
            for word, times in Counter(tokens(text)).items():
                counts = seen.setdefault(word, [0, 0, 0])
                counts[label] += 1
                counts[2] += 0 if label else times
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), *map(pa.array, zip(*seen.values()))], ["word", "harmless", "toxic", "places"])


def _evidence(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [evidence(lexicon.passages(tokens(text))) for text in text_bytes(batch)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column("label")], ["evidence", "label"])


def train(docs: DataFrame, labels: DataFrame, holdout: tuple[int, int]) -> Lexicon:
    """Learn the lexicon from at most ``SAMPLE`` labelled documents of each class.

    The lexicon holds the words whose log-odds are surely positive, so its size is
    bounded by the sample. Without such words every text scores near 0.
    """
    sample = _without_copies(labelled_sample(docs, labels, "toxic", SAMPLE, holdout))
    counts = (
        sample.mapInArrow(_word_counts, "word binary, harmless bigint, toxic bigint, places bigint")
        .groupBy("word")
        .agg(*[F.sum(c).alias(c) for c in ("harmless", "toxic", "places")])
    )
    harmless, toxic = sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not harmless or not toxic:
        return Lexicon({})
    size = counts.agg(F.sum("places") + PRIOR * F.count(F.lit(1))).first()[0]

    def log_odds(name: str, documents: int):
        return F.log((F.col(name) + PRIOR) / (documents - F.col(name) + PRIOR))

    score = log_odds("toxic", toxic) - log_odds("harmless", harmless)
    spread = F.sqrt(1 / (F.col("toxic") + PRIOR) + 1 / (F.col("harmless") + PRIOR))
    sure = counts.select("word", (score - CERTAINTY * spread).alias("score"), ((F.col("places") + PRIOR) / size).alias("chance"))
    rows = sure.where("score > 0").toArrow()
    scores, chances = rows["score"].to_numpy(), rows["chance"].to_numpy()
    if len(scores) == 0:
        return Lexicon({})
    decay = _decay(np.append(scores, -WORD_COST), np.append(chances, 1 - chances.sum()))
    lexicon = Lexicon({bytes(w): s for w, s in zip(rows["word"].to_pylist(), scores.tolist())}, decay)
    return _calibrated(lexicon, sample, labels.where(~in_fold(*holdout)).agg(F.avg("toxic")).first()[0])


def _without_copies(sample: DataFrame) -> DataFrame:
    """``(text, label)`` with one document of each group of copies, whose words would
    otherwise look like those of a whole class."""
    words = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    key = F.slice(F.array_sort(F.transform(words, lambda word: F.xxhash64(word))), 1, COPY_WORDS)
    first = F.min_by(F.struct("text", F.col("label").cast("int").alias("label")), "doc_id").alias("first")
    return materialize(sample.groupBy(key.alias("key")).agg(first).select("first.*"), "labelled-texts")


def _calibrated(lexicon: Lexicon, sample: DataFrame, toxic_share: float) -> Lexicon:
    """Logistic regression of the label on the evidence, at the labels' own shares."""
    rows = sample.mapInArrow(partial(_evidence, lexicon=lexicon), "evidence double, label int").toArrow()
    x, y = np.stack([rows["evidence"].to_numpy(), np.ones(len(rows))], axis=1), rows["label"].to_numpy()
    weight = np.where(y == 1, toxic_share / max(y.mean(), 1e-9), (1 - toxic_share) / max(1 - y.mean(), 1e-9)) / len(y)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        fit += np.clip(np.linalg.solve(curvature, x.T @ (weight * (y - p)) - 1e-4 * fit), -2, 2)
    return Lexicon(lexicon.words, lexicon.decay, float(fit[0]), float(fit[1]))


def _score(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [lexicon.passages(tokens(text)) for text in text_bytes(batch)]
        scores = lexicon.score(np.array([evidence(passages) for passages in found]))
        passages = [[{"first_word": a, "last_word": b, "surprise": s} for a, b, s in text if s > 0] for text in found]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, _PASSAGES)], ["doc_id", "score", "passages"])


_PASSAGES = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("surprise", pa.float64())]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score, passages)`` for every row of ``docs``: at least ``TOXIC`` means
    toxic, and ``passages`` lists by their word numbers those of which a harmless text as
    long has fewer than one.

    Words are cut at white space and ASCII punctuation. NULL and empty texts have no
    passage and score as harmless; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, passages array<struct<first_word:int,last_word:int,surprise:double>>"
    return docs.select("doc_id", "text").mapInArrow(partial(_score, lexicon=lexicon), schema)


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """The toxicity of all ``documents``, learnt from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs, train(docs, labels, (3, 1))).select(
        "doc_id",
        in_fold(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
