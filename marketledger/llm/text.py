"""Words and shingles as 64-bit hashes, computed for many documents at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased. ``bytes.lower``
changes ASCII letters only, so other letters keep their case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 17  # bytes hashed together; eight times as much is held for them


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    base = np.full(size, _BASE, dtype=np.uint64)
    inverse = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between ``values`` over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of ``text``.

    A word's hash is a polynomial in its bytes. Sums of ``byte * base**i`` over
    the text give every word's polynomial as a difference of two sums, so there
    is no loop over words. Long texts are summed in blocks that end between
    words, which keeps the memory at a few times the text.
    """
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    gaps = np.ones(len(data) + 2, dtype=np.int8)
    gaps[1:-1] = _SPACE[data]
    edges = np.flatnonzero(np.diff(gaps))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        lo, hi = starts[i], ends[j - 1]
        base, inverse = _powers(max(_BLOCK, 1 << int(hi - lo).bit_length()))
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum((data[lo:hi] + np.uint64(1)) * base[: hi - lo], out=sums[1:])
        first = starts[i:j] - lo
        hashes[i:j] = (sums[ends[i:j] - lo] - sums[first]) * inverse[first]
        i = j
    return mix(hashes), starts, ends


def document_words(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; none for NULL or empty texts."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        block.append(text or b"")
        size += len(block[-1]) + 1
        if size >= _BLOCK:
            yield from _block_words(block)
            block, size = [], 0
    if block:
        yield from _block_words(block)


def _block_words(block: list[bytes]) -> Iterator[np.ndarray]:
    hashes, starts, _ = word_hashes(b"\n".join(block))
    last = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in block]))
    first = 0
    for end in last:
        yield hashes[first:end]
        first = end


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    out = words[:n]
    for i in range(1, size):
        out = (out * _MIX) ^ words[i : i + n]
    return mix(out)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words. Fewer words count as
    one run; no words give an empty set."""
    if len(words) == 0:
        return words
    return np.unique(windows(words, min(size, len(words))))


def text_bytes(batch: pa.RecordBatch, name: str = "text") -> list[bytes | None]:
    """A string column of an Arrow batch as UTF-8 bytes."""
    column = batch.column(batch.schema.get_field_index(name))
    large = pa.types.is_large_string(column.type)
    return column.cast(pa.large_binary() if large else pa.binary()).to_pylist()


def document_key() -> Column:
    """What tells documents apart in a join: ``doc_id``, or the text where that is NULL."""
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.sha2("text", 256)).alias("text_hash"))


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one array per row."""
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=kind))
