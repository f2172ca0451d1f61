"""Documents rearranged for fill-in-the-middle training.

A text is cut after two of its units into prefix, middle and suffix, and written
with the middle last, so that a model learns to fill gaps. A unit is a run of A-Z
and a-z or any other single character, so no word is torn apart.

The units are counted and found without a loop over characters: the UTF-8 bytes are
read as 64-bit words, arithmetic on a word marks the bytes that end a unit, and the
bits set in each word are summed up to find the word that holds a given unit's end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.llm.text import text_bytes

MARKERS = (b"<P>", b"<S>", b"<M>")  # before the prefix, the suffix and the middle
_BATCH_BYTES = 16 << 20  # rearranged text that a task hands over at once


def _bytes(value: int) -> np.uint64:
    """A word with ``value`` in each of its eight bytes."""
    return np.uint64(value * 0x0101010101010101)


_TOP = _bytes(0x80)


def unit_ends(text: bytes) -> np.ndarray:
    """``text`` as 64-bit words in which the top bit of a byte is set where a unit ends.

    Adding a constant to the seven low bits of every byte carries into its top bit
    where the byte is at least ``a`` or beyond ``z``. A unit goes on after a byte if
    the next one continues the character, or if both are letters.
    """
    words = np.frombuffer(text + bytes(8 - len(text) % 8), dtype="<u8")
    low = (words | _bytes(0x20)) & _bytes(0x7F)
    letters = (low + _bytes(0x80 - ord("a"))) & ~(low + _bytes(0x7F - ord("z"))) & ~words & _TOP
    continuing = words & ~(words << np.uint64(1)) & _TOP

    def following(marks: np.ndarray) -> np.ndarray:
        return (marks >> np.uint64(8)) | (np.append(marks[1:], np.uint64(0)) << np.uint64(56))

    ends = ~(following(continuing) | (letters & following(letters))) & _TOP
    ends[-1] &= np.uint64((1 << 8 * (len(text) % 8)) - 1)
    return ends


def end_of_unit(ends: np.ndarray, upto: np.ndarray, unit: int) -> int:
    """The number of bytes in the first ``unit`` units; ``upto`` counts the units that
    end up to each word."""
    if unit == 0:
        return 0
    place = int(np.searchsorted(upto, unit))
    word = int(ends[place])
    for _ in range(unit - 1 - (int(upto[place - 1]) if place else 0)):
        word &= word - 1  # drops the lowest mark
    return 8 * place + (word & -word).bit_length() // 8


def rearranged(text: bytes, key: str, plain: int, suffix_first: int) -> tuple[int, str, bytes, int | None, int | None]:
    """Units, form, output and the characters of prefix and middle, as ``key`` decides."""
    ends = unit_ends(text)
    upto = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(upto[-1])
    digest = hashlib.sha256(key.encode()).digest()
    cut, other, kept, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
    if n == 0 or kept % 100 >= 100 - plain or any(mark in text for mark in MARKERS):
        return n, "plain", text, None, None
    first, second = (end_of_unit(ends, upto, unit) for unit in sorted((cut % (n + 1), other % (n + 1))))
    before, middle, after = text[:first], text[first:second], text[second:]
    p, s, m = MARKERS
    form, output = ("spm", s + after + p + before + m + middle) if order % 100 < suffix_first else ("psm", p + before + s + after + m + middle)
    return n, form, output, len(before.decode()), len(middle.decode())


_COLUMNS = pa.schema([("n", pa.int64()), ("form", pa.string()), ("output", pa.binary()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


def _rearrange(batches: Iterator[pa.RecordBatch], seed: int, plain: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows, size, first = batch.column("doc_id"), [], 0, 0
        for i, text in enumerate(text_bytes(batch)):
            key = ids[i].as_py()
            rows.append(rearranged(text or b"", f"{seed}:{'' if key is None else key}", plain, suffix_first))
            size += len(rows[-1][2])
            if size > _BATCH_BYTES or i == len(ids) - 1:
                columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), _COLUMNS)]
                columns[2] = columns[2].cast(pa.string())
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(rows)), *columns], ["doc_id", *_COLUMNS.names])
                rows, size, first = [], 0, i + 1


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``(doc_id, n, form, output, prefix_chars, middle_chars)`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; for
    ``suffix_first`` percent of the others) or ``plain`` (the text itself; for ``plain``
    percent). ``seed`` and ``doc_id`` alone decide, so repeated rows give equal results.
    Texts that contain a marker stay plain, as do NULL and empty ones, whose output is
    empty. ``n`` counts units. A NULL ``doc_id`` counts as empty text; other columns are
    ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n bigint, form string, output string, prefix_chars bigint, middle_chars bigint"
    return docs.select("doc_id", "text").mapInArrow(partial(_rearrange, seed=seed, plain=plain, suffix_first=suffix_first), schema)


def restored(output: Column, form: Column) -> Column:
    """The original text. No text holds a marker, so the markers split it safely."""
    psm = F.split(F.substr(output, F.lit(4)), "<[SM]>", 3)
    spm = F.split(F.substr(output, F.lit(4)), "<[PM]>", 3)
    return (
        F.when(form == "psm", F.concat(psm[0], psm[2], psm[1]))
        .when(form == "spm", F.concat(spm[1], spm[2], spm[0]))
        .otherwise(output)
    )


def rearranged_documents(spark, sf_dir: str) -> DataFrame:
    """All ``documents`` rearranged, with digests of the output and of the text
    rebuilt from it."""
    rows = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
