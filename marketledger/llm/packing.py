"""Documents packed into training sequences with a controlled mixture of sources.

Every source is a queue of its documents' tokens, cut into pieces of bounded size.
Queues are served by deficit round-robin: each round credits a source with its
share of one sequence, it sends the pieces that its credit covers, and what is left
carries over. A piece that ends at token ``e`` of its queue therefore goes out in
round ``ceil(e / credit)``, whatever the other queues do, so the whole schedule is a
sort by round. Sequences are cut from it without gaps; only the last one is padded.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketledger.llm.text import text_bytes, word_hashes
from marketledger.session import materialize

SEQUENCE_TOKENS = 4096
PIECE_TOKENS = 512
END_ID = 2
ROWS_PER_BLOCK = 8192
ROUNDS_PER_BLOCK = 64
CACHE_BITS = 20
CACHED_IDS = 1 << 22
ROWS_PER_CALL = 100
WORDS_PER_TEXT = 256


class WordIds:
    """Token ids by word hash: a cache of fixed size for one tokenizer.

    It is made for tokenizers that ignore case and white space and merge nothing
    across white space: a text's ids are then those of its words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.markers = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def _tell_markers_apart(self, text: bytes, hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> None:
        """Hash words with a marker of the tokenizer by their exact spelling: only that
        spelling is a token of its own."""
        for marker in self.markers:
            at = text.find(marker)
            while at >= 0:
                word = int(np.searchsorted(firsts, at, side="right")) - 1
                exact = text[firsts[word] : ends[word]]
                hashes[word] = int.from_bytes(hashlib.blake2b(exact, digest_size=8).digest(), "little")
                at = text.find(marker, int(ends[word]))

    def clear(self) -> None:
        self.keys = np.zeros(1 << CACHE_BITS, dtype=np.uint64)
        self.starts, self.sizes = (np.zeros(1 << CACHE_BITS, dtype=np.int32) for _ in range(2))
        self.ids, self.used = np.zeros(CACHED_IDS, dtype="<u4"), 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words``, one word after another, and the number of ids of each.

        Many words are encoded as one text with a marker between them, which takes less
        time than a text for each. Words that hold the marker are encoded on their own.
        """
        marker = self.markers[-1].decode() if self.markers else None
        size = WORDS_PER_TEXT if marker else 1
        groups = [words[i : i + size] for i in range(0, len(words), size)]
        flat, sizes = [], []
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast([(marker or "").join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            between = ids == self.tokenizer.token_to_id(marker) if marker else np.zeros(len(ids), dtype=bool)
            if between.sum() == len(group) - 1:
                flat.append(ids[~between])
                sizes.append(np.diff(np.flatnonzero(between), prepend=-1, append=len(ids)) - 1)
            else:
                alone = [e.ids for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                flat.append(np.fromiter(chain.from_iterable(alone), dtype="<u4"))
                sizes.append(np.array([len(ids) for ids in alone]))
        return np.concatenate(flat), np.concatenate(sizes)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of ``text``, and for each word its first byte and number of ids."""
        if self.used > CACHED_IDS // 2:
            self.clear()
        hashes, firsts, ends = word_hashes(text)
        self._tell_markers_apart(text, hashes, firsts, ends)
        slots = hashes >> np.uint64(64 - CACHE_BITS)
        starts, sizes = self.starts[slots], self.sizes[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            _, one, at = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[one]
            words = [text[i:j].decode() for i, j in zip(firsts[new].tolist(), ends[new].tolist())]
            found, n = self._encode_words(words)
            begin = self.used + np.cumsum(n) - n
            total = len(found)
            if self.used + total > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(total, dtype="<u4")])
            self.ids[self.used : self.used + total] = found
            self.used += total
            self.keys[slots[new]], self.starts[slots[new]], self.sizes[slots[new]] = hashes[new], begin, n
            starts[missing], sizes[missing] = begin[at], n[at]
        places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.ids[places], firsts, sizes


_word_ids = lru_cache(maxsize=1)(WordIds)  # lives as long as the worker


def encode(texts: list[bytes | None], path: str) -> list[np.ndarray]:
    """Token ids of each text with ``END_ID`` behind them."""
    texts = [text or b"" for text in texts]
    ids, firsts, sizes = _word_ids(path).encode(b"\n".join(texts))
    words = np.searchsorted(firsts, np.cumsum([len(text) + 1 for text in texts]))
    ends = np.concatenate(([0], np.cumsum(sizes)))[words]
    end = np.array([END_ID], dtype="<u4")
    return [np.concatenate([ids[a:b], end]) for a, b in zip([0, *ends[:-1]], ends)]


def _tokenize(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), ROWS_PER_CALL):
            part = batch.slice(i, ROWS_PER_CALL)
            ids = encode(text_bytes(part), path)
            columns = [pa.array([len(x) for x in ids], pa.int64()), pa.array([_packed(x) for x in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), *columns], ["doc_id", "source", "row", "n", "ids"])


def _packed(ids: np.ndarray) -> bytes:
    """Ids in as few bytes as the largest needs: the first byte says 2 or 4."""
    small = ids.max() < 1 << 16
    return bytes([2 if small else 4]) + ids.astype("<u2" if small else "<u4").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=f"<u{data[0]}", offset=1).astype("<u4")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each document with their ids; pieces that follow each other in a
    sequence become one."""
    for batch in batches:
        rows = []
        for doc_id, data, pieces in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "ids", "pieces"))):
            ids = _unpacked(data)
            joined: list[list[int]] = []
            for p in sorted(pieces, key=lambda p: p["start"]):
                last = joined[-1] if joined else None
                if last and last[2] == p["sequence"] and last[3] + last[1] == p["offset"]:
                    last[1] += p["length"]
                else:
                    joined.append([p["start"], p["length"], p["sequence"], p["offset"]])
            rows += [(doc_id, a, n, len(ids), s, o, ids[a : a + n].tobytes()) for a, n, s, o in joined]
        if rows:
            kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            )


def _earlier(*keys: str) -> Window:
    """All rows of earlier blocks; one row per block is left when this is used."""
    window = Window.partitionBy(*keys) if keys else Window
    return window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def _queued(tokens: DataFrame) -> DataFrame:
    """Add ``queue_start``, a document's place in its source's queue, counted in tokens.

    Queues run through blocks of documents by hash; a block starts where the
    earlier ones end, so a source of any size is numbered by many tasks.
    """
    blocks = max(1, tokens.count() // ROWS_PER_BLOCK)
    rows = tokens.select("row", "source", "n", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))
    starts = rows.groupBy("source", "block").agg(F.sum("n").alias("size"))
    starts = starts.select("source", "block", F.coalesce(F.sum("size").over(_earlier("source")), F.lit(0)).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("source", "block").orderBy("row")) - F.col("n")
    return rows.withColumn("inside", inside).join(starts, ["source", "block"]).select("row", "source", "n", (F.col("before") + F.col("inside")).alias("queue_start"))


def pack(docs: DataFrame, tokenizer_path: str, targets: dict[str, float] | None = None) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``, one row per piece.

    ``ids`` are a piece's token ids as little-endian unsigned 32-bit numbers; they
    start at token ``start`` of the document and at ``offset`` of the sequence. Every
    token of every document is in exactly one piece.

    ``targets`` gives the share of each source in the mixture; without it every source
    has its share of all tokens, and all run out together. Sources that it does not
    name share what it leaves, or a hundredth. Once a source is used up, the others
    fill its place. Documents without a ``source``, or all if there is no such column,
    form one. NULL and empty texts consist of the end token; repeated rows are packed
    as often as they occur; other columns are ignored.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", source.alias("source"), F.monotonically_increasing_id().alias("row"), "text")
    tokens = materialize(
        rows.mapInArrow(partial(_tokenize, path=tokenizer_path), f"doc_id {kind}, source string, row bigint, n bigint, ids binary"), "tokens"
    )
    everything = tokens.agg(F.sum("n")).first()[0] or 1
    sizes = tokens.groupBy("source").agg(F.sum("n").alias("size"))
    share = F.col("size") / everything
    if targets:
        others = sizes.where(~F.col("source").isin(*targets)).agg(F.sum("size")).first()[0] or 1
        share = F.col("size") / others * max(1 - sum(targets.values()), 0.01)
        for name, part in targets.items():
            share = F.when(F.col("source") == name, part).otherwise(share)
    credits = sizes.select("source", (share * SEQUENCE_TOKENS).alias("credit"))

    piece = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(PIECE_TOKENS).cast("long"))).alias("start")
    length = F.least(F.lit(PIECE_TOKENS), F.col("n") - F.col("start"))
    pieces = (
        _queued(tokens)
        .join(credits, "source")
        .select("row", "source", "n", "queue_start", "credit", piece)
        .select("row", "source", "start", length.alias("length"), (F.col("queue_start") + F.col("start")).alias("place"), "credit")
        .withColumn("round", F.ceil((F.col("place") + F.col("length")) / F.col("credit")))
        .withColumn("block", F.floor(F.col("round") / ROUNDS_PER_BLOCK))
    )
    pieces = materialize(pieces.drop("credit"), "pieces")
    starts = pieces.groupBy("block").agg(F.sum("length").alias("size"))
    starts = starts.select("block", F.coalesce(F.sum("size").over(_earlier()), F.lit(0)).alias("before"))
    inside = F.sum("length").over(Window.partitionBy("block").orderBy("round", "source", "place")) - F.col("length")
    placed = pieces.withColumn("inside", inside).join(starts, "block").select("row", "start", "length", (F.col("before") + F.col("inside")).alias("at"))

    first, last = (F.floor(x / SEQUENCE_TOKENS) for x in (F.col("at"), F.col("at") + F.col("length") - 1))
    begin = F.greatest("at", F.col("sequence") * SEQUENCE_TOKENS)
    end = F.least(F.col("at") + F.col("length"), (F.col("sequence") + 1) * SEQUENCE_TOKENS)
    cut = placed.select("row", "start", "length", "at", F.explode(F.sequence(first, last)).alias("sequence")).select(
        "row",
        F.struct(
            (F.col("start") + begin - F.col("at")).alias("start"),
            (end - begin).alias("length"),
            "sequence",
            (begin - F.col("sequence") * SEQUENCE_TOKENS).alias("offset"),
        ).alias("piece"),
    )
    return (
        tokens.select("row", "doc_id", "ids")
        .join(cut.groupBy("row").agg(F.collect_list("piece").alias("pieces")), "row")
        .select("doc_id", "ids", "pieces")
        .mapInArrow(_cut, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
    )


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences in the mixture in which they come."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
