"""Context-tree weighting over bytes, and a word-frequency baseline.

A byte is eight binary decisions. Each is predicted in the context of the bits so
far and of the last 0 to 5 bytes, by a Krichevsky-Trofimov estimate per context,
and the weights of the context tree mix the estimates of all depths. The counts
cover every training document; the score is the log-probability of a text's words
with single spaces between them, so it compares with the baseline.

The tree is never in one place. Contexts that agree in their last bytes form a
subtree, which a task computes from the counts; only the contexts of up to two
bytes, of which there are at most 2**24, are put together by the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.llm.labels import in_fold
from marketledger.llm.text import document_words, lists, text_bytes
from marketledger.session import materialize

DEPTH = 5  # bytes of context
SUBTREE = 3  # bytes of context that the strings of a subtree have in common
FREQUENT = 300_000  # strings, and words, that are looked up where the texts are read
BLOCK = 1 << 21
SUBTREE_BLOCK = 1 << 19  # strings whose subtrees are computed together
END = -1  # stands for the end of a text among word hashes
_PAD = b" " * DEPTH

Levels = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class SlotTable:
    """Values by 64-bit key for many lookups at once. Keys that share a slot with a
    later one are left out, so give the keys in ascending order of frequency.

    Only keys and values are sent to other processes; the table is built there."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.sent = keys, values.astype(np.float32)
        self.shift = np.uint64(64 - max(10, (4 * len(keys)).bit_length()))
        self.keys = np.zeros(1 << (64 - int(self.shift)), dtype=np.uint64)
        self.values = np.full(len(self.keys), np.nan)
        slots = self._slots(keys)
        self.keys[slots], self.values[slots] = keys, values

    def __reduce__(self):
        return SlotTable, self.sent

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values, NaN where the table has none."""
        slots = self._slots(keys)
        return np.where(self.keys[slots] == keys, self.values[slots], np.nan)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at ``x + 7``, taken back to ``x``."""
    product = np.prod([x + i for i in range(7)], axis=0)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _node(strings: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The node that predicts a last byte's ``bit``-th bit (earlier bytes and the bits so
    far behind a leading 1), and that bit."""
    byte, context = strings & np.uint64(255), strings & ~np.uint64(255)
    node = context | np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))
    return node, (byte >> np.uint64(7 - bit)) & np.uint64(1) == 1


def _leaves(strings: np.ndarray, times: np.ndarray, bit: int) -> tuple[np.ndarray, ...]:
    """The longest contexts of a bit, with the zeros and ones seen there."""
    nodes, values = _node(strings, bit)
    keys, at = np.unique(nodes, return_inverse=True)
    ones = np.bincount(at, times * values, len(keys))
    return keys, np.bincount(at, times, len(keys)) - ones, ones


def _weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None, depth: int, least: int) -> tuple[Levels, tuple[np.ndarray, ...]]:
    """Nodes, estimates and weights of the contexts of ``least`` to ``depth`` bytes, and
    the sums that they pass on to shorter contexts.

    ``split`` is the log-probability that longer contexts give to a node's bits, None
    where there are none. A node's weight is its own estimate's share in the mixture."""
    levels: Levels = []
    while True:
        weighted = own = _log_estimate(zeros, ones)
        if split is not None:
            weighted = np.logaddexp(own, split) - np.log(2)
        weight = np.ones(len(keys)) if split is None else np.exp(own - np.log(2) - weighted)
        levels.insert(0, (keys, (ones + 0.5) / (zeros + ones + 1), weight))
        keys, at = np.unique(keys & np.uint64((1 << 8 * depth) - 1), return_inverse=True)
        zeros, ones, split = (np.bincount(at, x, len(keys)) for x in (zeros, ones, weighted))
        if depth == least:
            return levels, (keys, zeros, ones, split)
        depth -= 1


def _log10_chance(levels: Levels, strings: np.ndarray, bit: int) -> np.ndarray:
    """Of a bit of the last byte of each string, after the bytes and bits before it.
    A context that was never seen leaves its weight to the next shorter one."""
    chance, rest, last = np.zeros(len(strings)), np.ones(len(strings)), np.full(len(strings), 0.5)
    for depth, (keys, one, weight) in enumerate(levels):
        if len(keys) == 0:
            break
        node, value = _node(strings & np.uint64((1 << 8 * (depth + 1)) - 1), bit)
        at = np.minimum(np.searchsorted(keys, node), len(keys) - 1)
        seen = keys[at] == node
        last = np.where(seen, np.where(value, one[at], 1 - one[at]), last)
        chance += np.where(seen, rest * weight[at] * last, 0)
        rest = np.where(seen, rest * (1 - weight[at]), rest)
    return np.log10(chance + rest * last)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Strings and their counts in blocks of whole subtrees, from rows sorted by subtree."""
    strings, times, size = [], [], 0
    for batch in batches:
        strings.append(batch.column("key").to_numpy().view(np.uint64))
        times.append(batch.column("times").to_numpy())
        size += batch.num_rows
        trees = batch.column("subtree").to_numpy()
        if size >= SUBTREE_BLOCK and trees[0] != trees[-1]:
            rest = int(np.searchsorted(trees, trees[-1]))
            yield np.concatenate([*strings[:-1], strings[-1][:rest]]), np.concatenate([*times[:-1], times[-1][:rest]])
            strings, times, size = [strings[-1][rest:]], [times[-1][rest:]], batch.num_rows - rest
    if size:
        yield np.concatenate(strings), np.concatenate(times)


def _sums_of_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What subtrees pass on to the contexts above them."""
    for strings, times in _subtrees(batches):
        known = times > 0
        for bit in range(8):
            _, (keys, *sums) = _weigh(*_leaves(strings[known], times[known], bit), None, DEPTH, SUBTREE)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, sums)], ["key", "zeros", "ones", "split"])


def _string_scores(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """The log10-probability of each string's last byte after the others."""
    for strings, times in _subtrees(batches):
        known = times > 0
        total = np.zeros(len(strings))
        for bit in range(8):
            levels, _ = _weigh(*_leaves(strings[known], times[known], bit), None, DEPTH, SUBTREE)
            total += _log10_chance(shared.value + levels, strings, bit)
        yield pa.RecordBatch.from_arrays([pa.array(strings.view(np.int64)), pa.array(times), pa.array(total)], ["key", "times", "value"])


def _streams(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks as strings of ``DEPTH + 1`` bytes, one ending at each byte, with
    the first and last position of each text among them."""
    block: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        block.append(_PAD + b" ".join((text or b"").lower().split()) + b"\n")
        size += len(block[-1])
        if size >= BLOCK or i == len(texts) - 1:
            data = np.frombuffer(b"".join(block), dtype=np.uint8)
            strings = np.zeros(len(data) - DEPTH, dtype=np.uint64)
            for j in range(DEPTH + 1):
                strings = (strings << np.uint64(8)) | data[j : len(data) - DEPTH + j]
            ends = np.cumsum([len(t) for t in block]) - DEPTH
            starts = np.concatenate(([0], ends[:-1] + DEPTH))
            yield strings, starts, ends
            block, size = [], 0


def _summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(times), len(found)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte strings (kind 0) and words (kind 1) of a batch, and how often they occur in
    training texts: 0 times if only in others."""
    for batch in batches:
        parts: dict[bool, list[bytes | None]] = {True: [], False: []}
        for text, training in zip(text_bytes(batch), batch.column("training").to_pylist()):
            parts[training].append(text)
        for training, texts in parts.items():
            if not texts:
                continue
            strings = []
            for all_strings, starts, ends in _streams(texts):
                inside = np.zeros(len(all_strings) + 1, dtype=np.int8)
                inside[starts] += 1
                inside[ends] -= 1
                strings.append(np.unique(all_strings[np.cumsum(inside[:-1]) > 0], return_counts=True))
            words = np.unique(np.concatenate(list(document_words(texts))), return_counts=True)
            for kind, (keys, times) in enumerate((_summed(*zip(*strings)), words)):
                yield _counts(kind, keys.view(np.int64), times * training)
            yield _counts(1, np.array([END]), np.array([len(texts) * training]))


def _counts(kind: int, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys), pa.array(times, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["kind", "key", "times"])


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of highest ``times``, at most ``most``: whole classes of a factor of
    2**(1/4), so the cut needs no global sort."""
    size_class = F.floor(4 * F.log2("times"))
    left, least = most, None
    for row in sorted(counts.groupBy(size_class.alias("c")).count().collect(), key=lambda r: -r["c"]):
        left -= row["count"]
        if left < 0:
            break
        least = row["c"]
    return counts.where(size_class >= least) if least is not None else counts.limit(0)


def _score_strings(counts: DataFrame) -> DataFrame:
    """``(key, times, value)``: the context tree's log10-probability of every string."""
    subtree = F.col("key").bitwiseAND((1 << 8 * (SUBTREE + 1)) - 256)
    strings = counts.select("key", "times", subtree.alias("subtree")).repartition("subtree").sortWithinPartitions("subtree")
    sums = strings.mapInArrow(_sums_of_subtrees, "key bigint, zeros double, ones double, split double")
    top = sums.groupBy("key").agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "split")]).orderBy("key").toArrow()
    keys, *values = (column.to_numpy() for column in top.columns)
    shared = counts.sparkSession.sparkContext.broadcast(_weigh(keys.view(np.uint64), *values, SUBTREE - 1, 0)[0])
    return strings.mapInArrow(lambda batches: _string_scores(batches, shared), "key bigint, times bigint, value double")


def _frequent(values: DataFrame) -> SlotTable:
    rows = _most_frequent(values.where("times > 0"), FREQUENT).toArrow()
    order = np.argsort(rows["times"].to_numpy(), kind="stable")
    return SlotTable(rows["key"].to_numpy().view(np.uint64)[order], rows["value"].to_numpy()[order])


def _score(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Sums over the frequent strings and words of each text, and its other ones."""
    strings, words = frequent.value
    for batch in batches:
        texts = text_bytes(batch)
        scores, rare_strings = [], []
        for found, starts, ends in _streams(texts):
            values = strings.get(found)
            missing = np.flatnonzero(np.isnan(values))
            values[missing] = 0
            sums = np.concatenate(([0.0], np.cumsum(values)))
            scores.append(sums[ends] - sums[starts])
            edges = np.searchsorted(missing, [starts, ends])
            rare_strings += [found[missing[i:j]].view(np.int64) for i, j in edges.T]
        sizes, logs, rare_words = [], [], []
        for hashes in document_words(texts):
            values = words.get(hashes)
            sizes.append(len(hashes))
            logs.append(float(np.nansum(values)))
            rare_words.append(hashes[np.isnan(values)].view(np.int64))
        columns = [
            batch.column("doc_id"),
            batch.column("row"),
            pa.array(np.concatenate(scores) if scores else [], pa.float64()),
            pa.array(sizes, pa.int64()),
            pa.array(logs, pa.float64()),
            lists(rare_strings, pa.int64()),
            lists(rare_words, pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "score", "n_words", "logs", "rare_strings", "rare_words"])


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` per row of ``docs``,
    by a model of the rows for which ``training`` is true.

    The tokens are the text's words and one end. ``base_score`` adds up
    ``log10((c + 1) / (N + V + 1))`` over them, where the token occurs ``c`` times among
    the ``N`` training tokens, ``V`` of them different. ``score`` is the context
    tree's log10-probability of the same words. NULL and empty texts consist of the
    end alone; repeated rows count and score as often as they occur; without
    training texts every bit costs one bit.

    The most frequent strings and words are broadcast, in bounded number. All others
    are joined with the full tables, so none is left out.
    """
    counted = docs.select("text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(_count, "kind int, key bigint, times bigint")
    counts = materialize(counted.groupBy("kind", "key").agg(F.sum("times").alias("times")), "counts")
    words = counts.where("kind = 1").select("key", "times", F.log10(F.col("times") + 1).alias("value"))
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0), F.coalesce(F.sum(F.when(F.col("key") == END, F.col("times"))), F.lit(0))).first()
    tokens, different, ends = total
    strings = materialize(_score_strings(counts.where("kind = 0")), "strings")
    frequent = docs.sparkSession.sparkContext.broadcast((_frequent(strings), _frequent(words)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row bigint, score double, n_words bigint, logs double, rare_strings array<bigint>, rare_words array<bigint>"
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    scored = materialize(numbered.mapInArrow(lambda batches: _score(batches, frequent), schema), "scored")
    by_strings = scored.select("row", F.explode("rare_strings").alias("key")).join(strings, "key").groupBy("row").agg(F.sum("value").alias("rare_score"))
    by_words = (
        scored.select("row", F.explode("rare_words").alias("key"))
        .join(words, "key")
        .groupBy("row")
        .agg(F.sum("value").alias("rare_logs"), F.count_if(F.col("times") == 0).alias("unknown"))
    )
    n_tokens = F.col("n_words") + 1
    return scored.join(by_strings, "row", "left").join(by_words, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (n_tokens - F.coalesce("unknown", F.lit(0)) - int(ends == 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + different + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_likelihoods(spark, sf_dir: str) -> DataFrame:
    """All ``documents`` scored by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, ~in_fold(7, 2)).select("doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
