"""Token counts of texts by a finite-state transducer instead of a tokenizer.

The vocabulary of a SentencePiece BPE model is compiled into a deterministic
transducer. It reads one character at a time, and every transition says by how much
the number of tokens changes. Merges can only reach back as far as a token is long, so
a state needs to remember only where a token that is still open may have begun.
States are compiled when a text first reaches them.

Texts are cut into chunks that are read side by side. A chunk maps the state before
it to a state after it and a count. It is first read from the initial state; where the
chunks before it lead to another one, it is read again until both paths meet, which
mostly takes a few characters. Composing the maps along the text gives every state and
the running count.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STATES = 1 << 18  # compiled states that a task keeps for the next texts
_BLOCK = 1 << 19  # characters read at a time
_CHUNK = 256
_SLOTS = 21  # the table of transitions has 2**21 places, for at most 2**18 + 2**19 entries
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_START = "\ud800"  # no text holds a lone surrogate
_SPACE = "▁"

Opening = tuple[str, str, int]  # see Transducer


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a BPE model with their merge scores: the highest score merges first."""

    name: str
    scores: dict[str, float]

    @staticmethod
    def load(path: str) -> Vocabulary:
        """The vocabulary of the SentencePiece model at ``path``, which must be BPE with
        byte fallback and leave texts as they are but for spaces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_unknown, model.is_control, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(is_a(i) for is_a in special)]
        vocabulary = Vocabulary(path, {model.id_to_piece(i): model.get_score(i) for i in ids})
        probes = ["", " ", "a", "  Two  spaces ", "ﬁne ½ é é ﻿", "line\nbreak\ttab", "\U0010fffe", "<s> </s> <unk> <0x41>"]
        if Transducer(vocabulary).count(probes).tolist() != [len(ids) for ids in model.encode(probes)]:
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")
        return vocabulary


class Transducer:
    """A state lists every place where a token that reaches beyond the text read so far
    may begin, as an opening ``(text since then, token before, tokens up to there minus
    tokens up to here)``. The token before is empty where it can't matter any more."""

    def __init__(self, vocabulary: Vocabulary):
        self.scores = vocabulary.scores
        letters = set("".join(self.scores))
        self.weights = {c: len(c.encode()) for c in letters} | dict.fromkeys(self.scores, 1)
        self.begun = {token[:i] for token in self.weights for i in range(1, len(token) + 1)}
        self.open = {token[:i] for token in self.weights for i in range(1, len(token))}
        self.adjacent = {token[i : i + 2] for token in self.scores for i in range(len(token) - 1)}
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple[Opening, ...]] = []
        self.numbers: dict[tuple[Opening, ...], int] = {}
        self.stable: dict[str, bool] = {}
        self.keys = np.full(1 << _SLOTS, -1, dtype=np.int64)
        self.following = np.zeros(1 << _SLOTS, dtype=np.int32)
        self.change = np.zeros(1 << _SLOTS, dtype=np.int8)
        self._number((("", "", 0),))

    def _number(self, state: tuple[Opening, ...]) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: of all neighbours, those with the best score merge."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, before: str, token: str) -> bool:
        """Whether ``token`` can come after the token ``before``: merging leaves both."""
        key = f"{before} {token}"  # tokens have no plain space
        if key not in self.stable:
            self.stable[key] = self.merged(before + token) == ([before, token] if before else [token])
        return self.stable[key]

    def _matters(self, before: str, text: str) -> bool:
        """Whether some merge could join an end of ``before`` with a token's beginning,
        if the token begins with ``text``."""
        if not before or before[-1] + text[0] not in self.adjacent:
            return False
        ends = [before[i:] for i in range(len(before))]
        return any(end + text in self.begun or any(end + text[:k] in self.scores for k in range(1, len(text))) for end in ends)

    def read(self, state: tuple[Opening, ...], letter: str) -> tuple[tuple[Opening, ...], int]:
        """The next state and by how much the number of tokens changes."""
        if letter == _START:
            return self.read((("", "", 0),), _SPACE)
        if letter not in self.weights:
            return (("", "", 0),), len(letter.encode())
        openings, last, count = [], "", 0
        for text, before, tokens in state:
            text += letter
            if text not in self.begun:
                continue
            before = before if self._matters(before, text) else ""
            if text in self.weights and self._follows(before, text):
                last, count = text, tokens + self.weights[text]
            if text in self.open:
                openings.append((text, before, tokens))
        return (*((text, before, tokens - count) for text, before, tokens in openings), ("", last, 0)), count

    def _compile(self, key: int) -> None:
        state, count = self.read(self.states[key >> 21], chr(key & 0x1FFFFF))
        slot = int(self._slots(np.array([key]))[0])
        while self.keys[slot] != -1:
            slot = (slot + 1) % len(self.keys)
        self.keys[slot], self.following[slot], self.change[slot] = key, self._number(state), count

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def _step(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One transition for many chunks at once."""
        keys = (states.astype(np.int64) << 21) | letters
        slots = self._slots(keys)
        missing = np.flatnonzero(self.keys[slots] != keys)
        while len(missing):
            free = self.keys[slots[missing]] == -1
            slots[missing[~free]] = (slots[missing[~free]] + 1) % len(self.keys)
            for key in np.unique(keys[missing[free]]).tolist():
                self._compile(key)
            missing = missing[self.keys[slots[missing]] != keys[missing]]
        return self.following[slots], self.change[slots]

    def _read_block(self, text: str, state: int) -> tuple[np.ndarray, int]:
        """The changes at every character of ``text`` and the last state."""
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        letters[letters == ord(" ")] = ord(_SPACE)
        chunks = -(-len(letters) // _CHUNK)
        rows = np.full(chunks * _CHUNK, ord(_START))
        rows[: len(letters)] = letters
        rows = np.ascontiguousarray(rows.reshape(chunks, _CHUNK).T)
        states = np.zeros((_CHUNK + 1, chunks), dtype=np.int32)
        changes = np.zeros((_CHUNK, chunks), dtype=np.int8)
        for i in range(_CHUNK):
            states[i + 1], changes[i] = self._step(states[i], rows[i])
        maps: dict[tuple[int, int], int] = {}  # chunk and state before it: state after it
        likely: dict[int, int] = {}  # the same for chunks whose paths never met, as in endless runs
        while True:
            before = []
            for chunk, (first, last) in enumerate(zip(states[0].tolist(), states[-1].tolist())):
                maps[chunk, first] = last
                before.append(state if chunk == 0 else after)
                after = maps.get((chunk, before[-1]), likely.get(before[-1], last))
            again = np.flatnonzero(before != states[0])
            if len(again) == 0:
                break
            states[0, again] = np.array(before)[again]
            for i in range(_CHUNK):
                following, changes[i, again] = self._step(states[i, again], rows[i, again])
                apart = following != states[i + 1, again]
                states[i + 1, again] = following
                again = again[apart]
                if len(again) == 0:
                    break
            likely.update(zip(states[0, again].tolist(), states[-1, again].tolist()))
        end = len(letters) - 1
        return changes.T.ravel()[: len(letters)], int(states[end % _CHUNK + 1, end // _CHUNK])

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """The number of tokens of each text."""
        texts = list(texts)
        joined = "".join(_START + text for text in texts if text)
        totals, total, state = [np.zeros(1, dtype=np.int64)], 0, 0
        for i in range(0, len(joined), _BLOCK):
            if len(self.states) > MOST_STATES:
                kept = self.states[state]
                self._forget()
                state = self._number(kept)
            changes, state = self._read_block(joined[i : i + _BLOCK], state)
            totals.append(total + np.cumsum(changes, dtype=np.int64))
            total = int(totals[-1][-1])
        ends = np.cumsum([len(text) + 1 if text else 0 for text in texts], dtype=np.int64)
        return np.diff(np.concatenate(totals)[ends], prepend=0)


_compiled: dict[str, Transducer] = {}  # kept for the next task of the same worker


def _count(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    if vocabulary.name not in _compiled:
        _compiled[vocabulary.name] = Transducer(vocabulary)
    transducer = _compiled[vocabulary.name]
    for batch in batches:
        texts, counts, held, size = batch.column("text").to_pylist(), [], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= _BLOCK:
                counts.append(transducer.count(held))
                held, size = [], 0
        counts.append(transducer.count(held))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(np.concatenate(counts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``: the length of the text in
    UTF-8 and in tokens of the SentencePiece model at ``model`` (``piece_bpe_32k.model`` in
    the folder that ``TOKENIZER_DIR`` names, unless given), without begin and end.

    NULL and empty texts have none of either. Repeated rows are counted each on its own,
    and other columns are ignored.
    """
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(partial(_count, vocabulary=vocabulary), f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark, sf_dir: str, limit: int = 4096) -> DataFrame:
    """The length of all ``documents`` in tokens, and which exceed ``limit``."""
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
