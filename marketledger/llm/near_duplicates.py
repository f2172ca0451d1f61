"""Near-duplicate documents by the Jaccard similarity of their word shingles.

MinHash bands propose candidates, odd sketches estimate their similarity, and
the full shingle sets decide. An odd sketch folds one MinHash sample per hash
range into a bitmap by parity: two sketches differ in as many bits as the
samples differ, less the bits hit twice, so their XOR population count tells
high similarities apart precisely.

Large groups of copies are never expanded into pairs:

* documents with equal shingle sets are one class with one representative;
* in a band bucket every representative is compared with the bucket's most
  central one, not with each other;
* representatives that this leaves outside their bucket's largest component are
  compared with blocks of the bucket's members, by sketch and then by shingles,
  and only links that join two components come out of it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.llm.graph import components
from marketledger.llm.text import document_key, document_words, lists, mix, shingle_set, text_bytes
from marketledger.session import materialize

BAND_ROWS = 5
MISSED_LINKS = 1e-6  # chance that a link at the threshold shares no bucket
SKETCH_BITS = 1024
SKETCH_MARGIN = 0.08  # over four standard deviations of the estimate
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1 << 18


def _bands(percent: int) -> int:
    return math.ceil(math.log(MISSED_LINKS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of MinHash values."""
    if len(shingles) == 0:
        return np.empty(0, dtype=np.int64)
    seeds = mix(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    factors, shifts = (seeds[::2] | np.uint32(1))[:, None], seeds[1::2][:, None]
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.full(bands * BAND_ROWS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(low), 4096):
        np.minimum(least, (low[i : i + 4096] * factors + shifts).min(axis=1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, BAND_ROWS).T:
        keys = mix(keys ^ row)
    return keys.view(np.int64)


def _odd_sketch(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The parity bitmap as longs, and the number of samples folded into it."""
    shift = np.uint64(64 - int(math.log2(SKETCH_BITS)))
    ranges = shingles >> shift
    samples = shingles[np.flatnonzero(np.diff(ranges, prepend=np.uint64(SKETCH_BITS)))]
    odd = np.bincount((mix(samples) >> shift).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64), len(samples)


def _describe(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, keys = [], [], []
        for words in document_words(text_bytes(batch)):
            shingles = shingle_set(words, size)
            counts.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            keys.append(_band_keys(shingles, bands))
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), lists(keys, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands"])


def _sketch(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(words, size) for words in document_words(text_bytes(batch))]
        sketches = [_odd_sketch(s) for s in sets]
        columns = [
            batch.column(0),
            lists([s.view(np.int64) for s in sets], pa.int64()),
            lists([s for s, _ in sketches], pa.int64()),
            pa.array([n for _, n in sketches], pa.int64()),
            lists([_band_keys(s, bands) for s in sets], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "shingles", "sketch", "samples", "bands"])


def _most_differing(samples, percent: int, exp=np.exp):
    """The most bits in which two odd sketches of so many samples together may
    differ if the sets are similar enough, with a small margin.

    Where the first shingle of a hash range is in one set only, the other set's sample
    differs too if it has one there, which is as likely as a range is filled at most."""
    least = percent / 100 - SKETCH_MARGIN
    apart = (1 - least) * (1 + samples / (2 * SKETCH_BITS))
    differing = samples * (apart / (2 * least + apart))
    return (1 - exp(differing * (-2 / SKETCH_BITS))) * (SKETCH_BITS / 2) + 1


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough by their sketches and by their full
    shingle sets."""
    bits = F.zip_with("x.sketch", "y.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    near = differing <= _most_differing(F.col("x.samples") + F.col("y.samples"), percent, F.exp)
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    union = F.size("x.shingles") + F.size("y.shingles") - F.col("common")
    return (
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.id"))
        .join(sets.alias("y"), F.col("b") == F.col("y.id"))
        .where(near)
        .select("a", "b", "x.shingles", "y.shingles", common.alias("common"))
        .where(100 * F.col("common") >= percent * union)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` per cent; the component
    is the smallest ``doc_id`` reachable over links and ``kept`` marks that
    document. A text of fewer words is one shingle. NULL texts and texts
    without words have no shingles and are linked with nothing. Rows with the
    same ``doc_id`` count as one document. Rows without a ``doc_id`` get the
    component of the documents with the same shingles, or NULL, and are kept
    only in the latter case. An empty table gives an empty result; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return _grouped(docs, percent, shingle_words).drop("digest")


def _grouped(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """:func:`near_duplicates` with the digest of each row's shingles."""
    docs = docs.select("doc_id", "text")
    bands = _bands(percent)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = materialize(
        docs.mapInArrow(
            partial(_describe, size=shingle_words, bands=bands),
            f"doc_id {id_type}, n_shingles bigint, digest binary, bands array<bigint>",
        ),
        "shingles",
    )
    classes = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    heads = described.join(classes, "digest").where(F.col("doc_id") == F.col("first"))

    in_bands = heads.select("first", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = materialize(in_bands.join(shared, "bucket"), "buckets")
    candidates = materialize(buckets.select(F.col("first").alias("id")).distinct(), "candidates")
    sets = materialize(
        docs.join(candidates, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(
            partial(_sketch, size=shingle_words, bands=bands),
            f"id {id_type}, shingles array<bigint>, sketch array<bigint>, samples bigint, bands array<bigint>",
        ),
        "sketches",
    )

    degree = buckets.groupBy("first").agg(F.sum("members").alias("degree"))
    centre = buckets.join(degree, "first").groupBy("bucket").agg(F.max_by("first", F.struct("degree", "first")).alias("b"))
    stars = (
        buckets.join(centre, "bucket").select(F.col("first").alias("a"), "b").where(F.col("a") != F.col("b")).distinct()
    )
    links = materialize(_links(stars, sets, percent), "star-links")
    missing = materialize(_outside_links(buckets, components(links), sets, percent), "other-links")
    if not missing.isEmpty():
        links = links.union(missing)

    found = components(links).withColumnRenamed("node", "first")
    return (
        described.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(found, "first", "left")
        .withColumn("component_id", F.coalesce("component", "first", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "digest")
    )


def _outside_links(buckets: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between a bucket's largest component and its other members, and among those
    others: enough of them to join all components that have a link.

    A bucket's members are dealt into blocks of bounded size, and a task compares
    one block's outsiders with another block."""
    id_type = buckets.schema["first"].dataType.simpleString()
    labelled = buckets.join(labels, F.col("first") == F.col("node"), "left").select(
        "bucket", "first", F.coalesce("component", "first").alias("component")
    )
    largest = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
    )
    members = materialize(labelled.join(largest, "bucket").drop("parts"), "members")
    sizes = sets.select("id", F.size("shingles").alias("size"))
    needed = F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("size") / BLOCK_SHINGLES)
    dealt = members.join(sizes, F.col("first") == F.col("id")).groupBy("bucket").agg(F.ceil(needed).alias("blocks"))
    blocks = (
        members.join(dealt, "bucket")
        .join(sets, F.col("first") == F.col("id"))
        .groupBy("bucket", "largest", "blocks", F.pmod(F.xxhash64("first"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("first", "component", "samples", "sketch", "bands", "shingles")).alias("all"))
    )
    blocks = materialize(blocks, "blocks")
    outside = F.filter("all", lambda member: member["component"] != F.col("largest")).alias("outside")
    alone = blocks.where("blocks = 1").select("bucket", "largest", outside, "all")
    several = blocks.where("blocks > 1")
    paired = several.select("bucket", "largest", outside).where(F.size("outside") > 0).join(several.select("bucket", "all"), "bucket")
    return alone.union(paired).mapInArrow(partial(_joining_links, percent=percent), f"a {id_type}, b {id_type}")


def _joining_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links from the outsiders of one block to another block of the bucket, without those
    between members that earlier links have joined."""
    for batch in batches:
        for i in range(batch.num_rows):
            bucket, largest = batch.column("bucket")[i].as_py(), batch.column("largest")[i].as_py()
            outside, block = batch.column("outside")[i].values, batch.column("all")[i].values
            a, a_part, a_samples, a_sketch, a_bands = _members(outside)
            b, b_part, b_samples, b_sketch, b_bands = _members(block)
            central = b_part == largest
            for j in range(len(a)):
                near = np.bitwise_count((b_sketch ^ a_sketch[j]).view(np.uint64)).sum(axis=1) <= _most_differing(a_samples[j] + b_samples, percent)
                hits = np.flatnonzero(near & (b_part != a_part[j]) & (central | (b > a[j])))
                shared = b_bands[hits] == a_bands[j]
                hits = hits[b_bands[hits, shared.argmax(axis=1)] == bucket]  # each pair in its first bucket only
                linked = hits[_similar(outside.field("shingles")[j].values, block.field("shingles").take(pa.array(hits)), percent)]
                parts, first = np.unique(b_part[linked], return_index=True)
                if len(parts):
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(a[j], len(parts))), pa.array(b[linked[first]])], ["a", "b"])
                    joined = a_part[j]
                    a_part[np.isin(a_part, parts)] = joined
                    b_part[np.isin(b_part, parts)] = joined


def _similar(shingles: pa.Array, others: pa.ListArray, percent: int) -> np.ndarray:
    """Which of the non-empty sets ``others`` are similar enough to ``shingles``."""
    if len(others) == 0:
        return np.empty(0, dtype=bool)
    own, flat = (np.asarray(s).view(np.uint64) for s in (shingles, others.flatten()))
    sizes = np.asarray(others.value_lengths())
    found = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
    common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(own) + sizes - common)


def _members(block: pa.StructArray) -> list[np.ndarray]:
    plain = [np.array(block.field(name).to_numpy(zero_copy_only=False)) for name in ("first", "component", "samples")]
    return plain + [block.field(name).flatten().to_numpy().reshape(len(block), -1) for name in ("sketch", "bands")]


def drop_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept."""
    dropped = materialize(_grouped(docs, percent, shingle_words).where(~F.col("kept")).select("doc_id", "digest").distinct(), "dropped")
    no_hash = F.lit(None).cast("string").alias("text_hash")
    named = dropped.where("doc_id IS NOT NULL").select(F.struct("doc_id", no_hash).alias("_copy"))
    nameless = (
        docs.where("doc_id IS NULL")
        .select(document_key().getField("text_hash").alias("text_hash"), "text")
        .mapInArrow(partial(_describe, size=shingle_words, bands=1), "doc_id string, n_shingles bigint, digest binary, bands array<bigint>")
        .join(dropped.where("doc_id IS NULL").select("digest"), "digest", "left_semi")
        .select(F.struct(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("doc_id").alias("text_hash")).alias("_copy"))
    )
    return docs.join(named.union(nameless), document_key() == F.col("_copy"), "left_anti")


def linked_at_85_percent(spark, sf_dir: str) -> DataFrame:
    """Copies in ``documents``: components over three-word shingles at 85 per cent."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85, shingle_words=3)
