"""Long passages that documents share, exactly or with small changes.

Runs of words at chosen places are seeds: short ones, which edited passages keep, and
long ones, which tell a passage from others that hold parts of it. Every seed is joined
with its first occurrence in the corpus only, so a passage in thousands of documents
gives each of them one set of matches.

The matches of two documents are chained: a chain runs forward in both texts, gains by
every match and pays for the words between them. A Fenwick tree over the places in one
text finds the best chain that a match can continue. Only the words around the chains are
then fetched and aligned, from the first match on and again after every difference that
is too long, to find where passages begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.llm.text import document_words, lists, text_bytes, windows, word_hashes
from marketledger.session import materialize

SEED_WORDS = 6
SEED_SHARE = 8  # one in so many short runs is a seed, wherever it stands
LONG_WINDOW = 20  # of so many long runs in a row at least one is a seed
GAP_COST = 0.05  # what a word between two matches takes from a chain, on either side
MARGIN = 128  # words fetched before and after a chain
RESYNC = 30  # words that alignment skips at most, both sides together
MIN_WORDS = 50


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the short runs that are seeds by their hash alone."""
    runs = windows(words, SEED_WORDS)
    places = np.flatnonzero(runs % np.uint64(SEED_SHARE) == 0)
    return runs[places], places


def long_seeds(words: np.ndarray, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the long runs that are smallest in some window of runs."""
    runs = windows(words, run_words)
    if len(runs) == 0:
        return runs, np.empty(0, dtype=np.int64)
    lows = np.lib.stride_tricks.sliding_window_view(runs, min(LONG_WINDOW, len(runs)))
    places = np.unique(lows.argmin(axis=1) + np.arange(len(lows)))
    return runs[places], places


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Deal ``matches``, the places of equal words in two texts, into chains that run
    forward in both. Every match is in one chain."""
    matches = sorted(set(matches))
    ranks = {place: rank for rank, place in enumerate(sorted({other for _, other in matches}), 1)}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ranks) + 1)  # best chain ends up to a place
    scores, before, waiting = [], [], []
    for i, (at, other) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < at:  # matches at one place do not continue each other
            for j in waiting:
                end = (scores[j] + GAP_COST * sum(matches[j]), j)
                rank = ranks[matches[j][1]]
                while rank < len(tree):
                    tree[rank] = max(tree[rank], end)
                    rank += rank & -rank
            waiting = []
        best, rank = (-np.inf, -1), ranks[other] - 1
        while rank:
            best = max(best, tree[rank])
            rank -= rank & -rank
        gain = best[0] - GAP_COST * (at + other)
        scores.append(SEED_WORDS + max(0.0, gain))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(i)
    found, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def regions(found: list[list[tuple[int, int]]]) -> list[list[tuple[int, int]]]:
    """Join chains that overlap in both texts, as those of a text that repeats itself do,
    so that each stretch of text is aligned once."""
    done, near = [], []  # each: end in the text, first and last place in the other one, matches
    for chain in sorted(found):
        last, low, high = chain[-1][0], chain[0][1], chain[-1][1]
        done += [region for region in near if region[0] + MARGIN < chain[0][0]]
        apart = []
        for region in near:
            if region[0] + MARGIN < chain[0][0]:
                continue
            if region[1] <= high + MARGIN and low <= region[2] + MARGIN:
                last, low, high, chain = max(last, region[0]), min(low, region[1]), max(high, region[2]), region[3] + chain
            else:
                apart.append(region)
        near = [*apart, (last, low, high, chain)]
    return [matches for *_, matches in done + near]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts have in common at their starts."""
    done, size = 0, 64
    while True:
        n = min(len(a) - done, len(b) - done, size)
        differ = np.flatnonzero(a[done : done + n] != b[done : done + n])
        if len(differ):
            return done + int(differ[0])
        done, size = done + n, 2 * size
        if done == min(len(a), len(b)):
            return done


def extend(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Align two texts from their starts for as long as they agree: the runs of equal
    words, as their places in both and their length. After a difference, the nearest
    place where four words agree again continues the alignment."""
    runs, i, j = [], 0, 0
    while True:
        n = _agreeing(a[i:], b[j:])
        if n:
            runs.append((i, j, n))
            i, j = i + n, j + n
        fours_a, fours_b = (windows(text.astype(np.uint64), 4) for text in (a[i : i + RESYNC + 4], b[j : j + RESYNC + 4]))
        again = np.argwhere(fours_a[:, None] == fours_b[None, :])
        again = again[again.sum(axis=1) <= RESYNC]
        if len(again) == 0:
            return runs
        skip_a, skip_b = again[np.lexsort((np.abs(again[:, 0] - again[:, 1]), again.sum(axis=1)))[0]].tolist()
        i, j = i + skip_a, j + skip_b


def shared(a: np.ndarray, b: np.ndarray, matches: list[tuple[int, int]], min_words: int) -> list[tuple[int, int, int, int, int]]:
    """The passages around ``matches`` in which at least ``min_words`` words agree:
    start and end in ``a``, start and end in ``b``, and the words that agree."""
    found: list[tuple[int, int, int, int, int]] = []
    passed: dict[int, list[tuple[int, int]]] = {}
    for at, other in sorted(matches):
        if any(first <= at < last for first, last in passed.get(other - at, ())):
            continue
        if any(p[0] <= at < p[1] and p[2] <= other < p[3] for p in found):
            continue  # text that repeats itself inside a passage
        ahead, back = extend(a[at:], b[other:]), extend(a[:at][::-1], b[:other][::-1])
        for i, j, n in ahead:
            passed.setdefault(other + j - at - i, []).append((at + i, at + i + n))
        (after_a, after_b), (before_a, before_b) = ((runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]) if runs else (0, 0) for runs in (ahead, back))
        agree = sum(n for _, _, n in ahead + back)
        if agree >= min_words:
            found.append((at - before_a, at + after_a, other - before_b, other + after_b, agree))
    return found


def _seeds(batches: Iterator[pa.RecordBatch], long_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, places = [], []
        for words in document_words(text_bytes(batch)):
            found, at = (np.concatenate(both) for both in zip(seeds(words), long_seeds(words, long_words)))
            again = np.ones(len(found), dtype=bool)
            again[np.unique(found, return_index=True)[1]] = False
            hashes.append(found.view(np.int64))
            places.append(np.where(again, -1 - at, at).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists(hashes, pa.int64()), lists(places, pa.int32())], ["doc_id", "seeds", "places"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [(w >> np.uint64(32)).astype(np.uint32).view(np.int32) for w in document_words(text_bytes(batch))]
        yield pa.RecordBatch.from_arrays([batch.column(0), lists(words, pa.int32())], ["id", "words"])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        taken, rows = [], []
        for i, matches in enumerate(batch.column("matches")):
            places = matches.values.to_numpy()
            for region in regions(chains(list(zip((places >> 32).tolist(), (places & 0xFFFFFFFF).tolist())))):
                taken.append(i)
                own, others = zip(*region)
                start, source_start = max(0, min(own) - MARGIN), max(0, min(others) - MARGIN)
                rows.append((start, max(own) + MARGIN - start, source_start, max(others) + MARGIN - source_start, [(a - start) << 32 | (b - source_start) for a, b in region]))
        if not rows:
            continue
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int32()] * 4, pa.list_(pa.int64())])]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(taken)), batch.column(1).take(pa.array(taken)), *columns], _CHAIN)


_CHAIN = ["doc_id", "source_id", "start", "length", "source_start", "source_length", "matches"]


def _aligned(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        ids = [batch.column(name).to_pylist() for name in ("doc_id", "source_id", "start", "source_start")]
        texts = [[x.values.to_numpy() for x in batch.column(name)] for name in ("words", "source_words", "matches")]
        for doc_id, source_id, start, source_start, a, b, places in zip(*ids, *texts):
            matches = list(zip((places >> 32).tolist(), (places & 0xFFFFFFFF).tolist()))
            for first, last, source_first, source_last, agree in shared(a, b, matches, min_words):
                rows.append((doc_id, start + first, start + last, source_id, source_start + source_first, source_start + source_last, agree))
        if rows:
            kind = batch.schema.field("doc_id").type
            kinds = [kind, pa.int32(), pa.int32(), kind, pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], _PASSAGE)


_PASSAGE = ["doc_id", "start_word", "end_word", "source_id", "source_start", "source_end", "matched_words"]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` that an earlier document has too, one row per passage and source.

    ``(doc_id, start_word, end_word, source_id, source_start, source_end,
    matched_words)``: words ``start_word`` up to, not including, ``end_word`` of the
    document repeat those of the source, and at least ``min_words`` of them agree.
    Case is ignored. Of all documents with a passage, the one with the smallest
    ``doc_id`` is the source and gets no row for it; repeats inside one document
    don't count. NULL, empty and short texts share nothing, and neither do rows
    without a ``doc_id``. Rows with the same ``doc_id`` are one document. Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    kind = docs.schema["doc_id"].dataType.simpleString()
    long_words = max(SEED_WORDS, min_words - LONG_WINDOW + 1)  # every exact repeat of min_words has such a seed
    found = docs.mapInArrow(partial(_seeds, long_words=long_words), f"doc_id {kind}, seeds array<bigint>, places array<int>")
    places = found.select("doc_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("doc_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at"))
    # Only the first place of a seed in a document is not negative. Plain numbers keep the
    # aggregate in hash tables, and a table of its own lets the join split a frequent seed.
    first = materialize(
        places.groupBy("seed")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"), F.min_by("at", F.when(F.col("at") >= 0, F.col("doc_id"))).alias("source_at"))
        .where("source_id != last_id")
        .select("seed", "source_id", "source_at"),
        "first-places",
    )
    matches = places.join(first, "seed").where("doc_id != source_id")
    at = F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at")).cast("long")
    pairs = matches.groupBy("doc_id", "source_id").agg(F.collect_list(F.shiftleft(at, 32) + F.col("source_at")).alias("matches"))
    chain = f"doc_id {kind}, source_id {kind}, start int, length int, source_start int, source_length int, matches array<bigint>"
    chained = materialize(pairs.mapInArrow(_chained, chain).withColumn("chain", F.monotonically_increasing_id()), "chains")

    # Each chain asks both documents for the words around it.
    own = chained.select(F.col("doc_id").alias("id"), "chain", F.lit(False).alias("of_source"), "start", "length")
    asked = own.union(chained.select("source_id", "chain", F.lit(True), "source_start", "source_length"))
    texts = docs.join(asked.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(_words, f"id {kind}, words array<int>")
    parts = asked.join(texts, "id").select("chain", "of_source", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
    both = parts.groupBy("chain").agg(*[F.max(F.when(F.col("of_source") == side, F.col("words"))).alias(name) for side, name in ((False, "words"), (True, "source_words"))])
    result = f"doc_id {kind}, start_word int, end_word int, source_id {kind}, source_start int, source_end int, matched_words int"
    return chained.join(both, "chain").mapInArrow(partial(_aligned, min_words=min_words), result).distinct()


def _without(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(text_bytes(batch), batch.column("_spans").to_pylist()):
            if text and spans:
                starts = [*word_hashes(text)[1].tolist(), len(text)]
                kept, at = [], 0
                for span in sorted(spans, key=lambda s: s["start_word"]):
                    kept.append(text[at : max(at, starts[span["start_word"]])])
                    at = max(at, starts[span["end_word"]])
                text = b"".join(kept) + text[at:]
            texts.append(text)
        at = batch.schema.get_field_index("text")
        cut = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
        yield batch.set_column(at, "text", cut).select(columns)


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but its source.

    All columns are kept. A document of which nothing is left goes; those without
    words to begin with stay.
    """
    spans = repeated_passages(docs, min_words).groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("_spans"))
    spans = materialize(spans, "repeats")  # read twice below, and small enough to send to the texts if they are few
    marked = docs.join(spans, "doc_id", "left").select(*docs.columns, "_spans")
    whole = marked.where("_spans IS NULL").drop("_spans")
    cut = marked.where("_spans IS NOT NULL").mapInArrow(partial(_without, columns=docs.columns), docs.schema)
    return whole.union(cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def document_passages(spark, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` share."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
