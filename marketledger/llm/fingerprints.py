"""Document fingerprints: every shingle hash below a fixed fraction of the range.

The threshold is the same for all texts, so a long text keeps more hashes than a
short one, the union of two fingerprints is the fingerprint of both texts
together, and the share of one fingerprint found in another estimates how much of
a text another one contains, however unequal they are. All of it is SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_FRACTION = 8  # one in so many hashes is kept
HASH_BITS = 48
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fingerprint(text: Column) -> Column:
    """Sorted distinct hashes of the text's five-word runs that lie below the threshold.

    A text of one to four words is one run. Where no hash lies below the threshold
    the smallest one stands alone, so that only texts without words have an
    empty fingerprint. A NULL text counts as empty.
    """
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        whole = F.array(F.shiftrightunsigned(F.xxhash64(F.array_join(w, " ")), 64 - HASH_BITS))
        runs = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
            lambda first, i: F.shiftrightunsigned(
                F.xxhash64(first, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]), 64 - HASH_BITS
            ),
        )
        return F.when(F.size(w) >= SHINGLE_WORDS, runs).when(F.size(w) > 0, whole).otherwise(F.array().cast("array<bigint>"))

    def keep(all_hashes: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(all_hashes, lambda h: h < F.lit((1 << HASH_BITS) // KEPT_FRACTION))))
        return F.when((F.size(low) > 0) | (F.size(all_hashes) == 0), low).otherwise(F.array(F.array_min(all_hashes)))

    return _with(_with(words, hashes), keep)


def _with(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def merge(left: Column, right: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.array_sort(F.array_union(left, right))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share, 0 to 1, of ``part``'s text that is in ``whole``'s; 1 for an empty part."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(left: Column, right: Column) -> Column:
    """The estimated Jaccard similarity, 0 to 1; 1 for two empty fingerprints."""
    common = F.size(F.array_intersect(left, right))
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(common / (F.size(left) + F.size(right) - common))


def written(prints: Column) -> Column:
    """A fingerprint as one string of hexadecimal hashes."""
    return F.array_join(F.transform(prints, lambda h: F.hex(h)), ",")


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` and a column ``next``: the following row in descending order of
    ``doc_id``, and the first row for the last one; NULL for rows without an id.

    The rows are dealt to ranges of ids, several for each shuffle partition. A
    range's top row is sent to the range above as well, where it follows the last
    row, so every row is shuffled once. Only the bounds of the ranges pass through
    the driver. Rows with the same id follow each other in order of their text.
    """
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = (
        docs.select("doc_id")
        .where("doc_id IS NOT NULL")
        .repartitionByRange(ranges, "doc_id")
        .groupBy(F.spark_partition_id().alias("range"))
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .sort("low")
        .collect()
    )
    kind = f"array<{docs.schema['doc_id'].dataType.simpleString()}>"
    lows, highs = (F.split(F.lit(",".join(str(b[end]) for b in bounds)), ",").try_cast(kind) for end in ("low", "high"))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))] or [F.lit(0)])
    number = F.aggregate(  # how many ranges start at or below the id, by binary search
        steps, F.lit(0), lambda at, step: F.when(F.get(lows, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)
    )
    above = F.when(F.col("doc_id") == F.get(highs, F.col("_range") - 1), F.col("_range") % max(1, len(bounds)) + 1)
    without_id = -1 - F.pmod(F.xxhash64("text"), F.lit(ranges)).cast("int")
    dealt = (
        docs.withColumn("_range", F.when(F.col("doc_id").isNull(), without_id).otherwise(number))
        .select(*docs.columns, F.posexplode(F.array("_range", above)).alias("_copy", "_range"))
        .where("_range IS NOT NULL")
    )
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("doc_id"), "text")
    following = F.when(F.col("doc_id").isNotNull(), F.lead(F.struct(*docs.columns)).over(order))
    return dealt.withColumn("next", following).where("_copy = 0").select(*docs.columns, "next")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to an edit: one row per document.

    The edited text has its last ``floor(n_chars / 2)`` code points replaced by the
    first as many of the next document, in descending order of ``doc_id`` and
    round to the first. ``near_edited`` and ``near_next`` are the likeness of the
    document's fingerprint to the edited text's and to the next document's.

    A NULL text counts as empty. Rows that share a ``doc_id`` follow each other in
    order of their text; rows without one are left unedited and compared with the
    empty text. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("prints", fingerprint(F.col("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next.text", F.lit(1), half))
    return (
        with_next(texts)
        .withColumn("n_chars", F.char_length("text"))
        .withColumn("edited", F.when(F.col("next").isNull(), F.col("text")).otherwise(edited))
        .withColumn("edited_prints", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            F.col("n_chars").cast("long"),
            F.sha2("edited", 256).alias("edited_sha256"),
            written(F.col("prints")).alias("fingerprint"),
            written(F.col("edited_prints")).alias("edited_fingerprint"),
            likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
            likeness(F.col("prints"), F.coalesce("next.prints", F.array().cast("array<bigint>"))).alias("near_next"),
        )
    )


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
