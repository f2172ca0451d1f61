"""Hard negatives for contrastive training: rows of another label that score almost
as high against an anchor as its positives do.

Every vector is summarised in segments, each by its mean and its deviation from it.
The inner product of two segments differs from that of their means by at most the
product of their deviations, so summaries bound a score from both sides. Pairs whose
bounds leave a chance are bounded again with shorter segments, and only what is left
is scored exactly. Nothing that belongs to the result is lost.

Anchors and rows meet block by block: a task holds one block of each, whatever the
size of the table or of a label.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.operators.ranking import top_n_per_group
from marketledger.session import materialize

SEGMENTS = (16, 4)  # components of a segment, from coarse to fine
MOST_ROWS = 65_536  # rows of a block
MOST_ANCHORS = 16_384  # anchors of a block
_QUERY_TILE, _ROW_TILE, _PAIRS = 256, 2048, 16_384
_GATHERED = 25  # how much more it costs to score a pair on its own
_BEST = "query long, vec_id long, score long"


def _vectors(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Whole numbers ``floor(scale * x)``, with zeros after shorter vectors."""
    column = column.combine_chunks()
    out = np.zeros((len(column), width))
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return out


def _summaries(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled means and deviations of all segments: the product of two vectors' means
    plus or minus the product of their deviations bounds their inner product."""
    parts = vectors.reshape(len(vectors), -1, length)
    means = parts.mean(axis=2)
    return means * np.sqrt(length), np.linalg.norm(parts - means[:, :, None], axis=2)


def _better(best: np.ndarray, query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int, least: np.ndarray) -> np.ndarray:
    """The first ``k`` (query, id, score) rows of each query among ``best`` and new ones.
    Raises ``least``, the score that a further row needs."""
    found = np.concatenate([best, np.stack([query, ids, score.astype(np.int64)], axis=1)])
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    found = found[np.arange(len(found)) - first < k]
    full = np.flatnonzero(np.bincount(found[:, 0], minlength=len(least)) == k)
    least[full] = found[np.searchsorted(found[:, 0], full, side="right") - 1, 2]
    return found


def _search(queries: pa.Table, rows: pa.Table, k: int, scale: int) -> pa.Table:
    """For each query, its ``k`` best rows of this block with a score from ``low`` to
    ``high`` and the same label or another one, as ``same`` says."""
    longest = max((pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in (queries, rows))
    width = max(1, -(-longest // SEGMENTS[0])) * SEGMENTS[0]
    wanted, given = _vectors(queries["vector"], width, scale), _vectors(rows["vector"], width, scale)
    levels = [(_summaries(wanted, s), _summaries(given, s)) for s in SEGMENTS]
    number, anchor, label, same, low, high = (queries[c].to_numpy() for c in ("query", "anchor_id", "label", "same", "low", "high"))
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    found = [np.empty((0, 3), dtype=np.int64)]
    for a in range(0, len(number), _QUERY_TILE):
        q = slice(a, a + _QUERY_TILE)
        best, least = found[0][:0], low[q].astype(np.float64)
        for b in range(0, len(ids), _ROW_TILE):
            r = slice(b, b + _ROW_TILE)
            (m, d), (n, e) = ([x[q] for x in levels[0][0]], [x[r] for x in levels[0][1]])
            middle, spread = m @ n.T, d @ e.T
            # Scores are whole numbers, so half of one covers rounding errors.
            chance = (middle + spread > least[:, None] - 0.5) & (middle - spread < high[q, None] + 0.5)
            chance &= (label[q, None] == labels[None, r]) == same[q, None]
            i, j = np.nonzero(chance & (anchor[q, None] != ids[None, r]))
            if _GATHERED * len(i) > chance.size:
                # Many are left: scoring all pairs at once is cheaper than picking some.
                score = (wanted[q] @ given[r].T)[i, j]
                fits = (score >= least[i]) & (score <= high[a + i])
                best = _better(best, i[fits], ids[b + j[fits]], score[fits], k, least)
                continue
            for p in range(0, len(i), _PAIRS):
                x, y = i[p : p + _PAIRS], j[p : p + _PAIRS]
                for (m, d), (n, e) in levels[1:]:
                    middle = np.einsum("ij,ij->i", m[a + x], n[b + y])
                    spread = np.einsum("ij,ij->i", d[a + x], e[b + y])
                    chance = (middle + spread > least[x] - 0.5) & (middle - spread < high[a + x] + 0.5)
                    x, y = x[chance], y[chance]
                score = np.einsum("ij,ij->i", wanted[a + x], given[b + y])
                fits = (score >= least[x]) & (score <= high[a + x])
                best = _better(best, x[fits], ids[b + y[fits]], score[fits], k, least)
        found.append(np.stack([number[a + best[:, 0]], best[:, 1], best[:, 2]], axis=1))
    columns = np.concatenate(found).T
    return pa.Table.from_arrays([pa.array(c.copy()) for c in columns], ["query", "vec_id", "score"])


def best_rows(queries: DataFrame, rows: DataFrame, n_queries: int, n_rows: int, k: int, scale: int) -> DataFrame:
    """``(query, vec_id, score, rank)``: the ``k`` best rows of every query.

    ``queries`` has the columns ``query, anchor_id, vector, label, same, low, high`` and
    ``rows`` has ``vec_id, vector, label``. Each block of queries meets each block of rows
    in a task of its own, which forwards at most ``k`` rows for a query.
    """
    row_blocks = max(1, -(-n_rows // min(MOST_ROWS, max(8192, n_rows // 64))))
    query_blocks = max(1, -(-n_queries // MOST_ANCHORS))

    def dealt(table: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # toDF: both sides may stem from one table, whose columns Spark must tell apart.
        table = table.toDF(*table.columns)
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks))).withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)")))

    left = dealt(queries, "query", "query_block", query_blocks, "row_block", row_blocks)
    right = dealt(rows, "vec_id", "row_block", row_blocks, "query_block", query_blocks)
    keys = ["query_block", "row_block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(partial(_search, k=k, scale=scale), _BEST)
    return top_n_per_group(near, ["query"], [F.col("score").desc(), F.col("vec_id")], k, keep_rank=True)


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` has ``vec_id, embedding, label``, and ``anchors`` says which rows are
    anchors. A score is the inner product of two vectors in whole numbers
    ``floor(scale * x)``; it is exact below 2**53. An anchor's positives are its best
    other rows of the same label. For each of them come the best rows of other labels
    whose score lies within ``window`` percent of the positive's. Smaller ids win ties.

    Rows without id, label or vector, or with a component that is NULL or not finite,
    take no part. Of rows that share an id, the one with the smallest label and vector
    counts. Shorter vectors are filled up with zeros. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct("label", F.col("embedding").alias("vector"))).alias("row"), F.max(anchors).alias("is_anchor"))
    rows = materialize(rows.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector", "is_anchor"), "embeddings")
    size = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    asking = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "vector", "label")
    rows = rows.drop("is_anchor")

    wide = [F.lit(-(2.0**60)).alias("low"), F.lit(2.0**60).alias("high")]
    own = asking.select(F.col("anchor_id").alias("query"), "*", F.lit(True).alias("same"), *wide)
    found = best_rows(own, rows, size[1], size[0], positives, scale).select(
        F.col("query").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("query") * positives + F.col("rank") - 1).alias("query")
    )
    found = materialize(found, "positives")
    low, high = (F.col("positive_score") * percent / 100 for percent in window)
    others = found.join(asking, "anchor_id").select("query", "anchor_id", "vector", "label", F.lit(False).alias("same"), F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high"))
    near = best_rows(others, rows, size[1] * positives, size[0], negatives, scale)
    return near.join(found, "query").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
