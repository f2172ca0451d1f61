"""Token counts of a transducer, compared with the tokenizer it was compiled from."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from marketledger.llm.token_counts import _BLOCK, Transducer, Vocabulary, count_tokens


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def expected(model: str, texts: list[str]) -> list[int]:
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model)
    return [len(ids) for ids in tokenizer.encode(texts)]


def made_up(seed: int) -> list[str]:
    """Texts of random characters, of random pieces and with long runs of one character."""
    draw = random.Random(seed)
    letters = [chr(i) for i in range(32, 127)] + list("éßñ▁ 日本語\n\t\0\U0001F600")
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 300))) for _ in range(100)]
    texts += ["".join(draw.choices("aeinorst ", k=draw.randint(0, 600))) for _ in range(50)]
    return texts + ["a" * n + " " * m + "=" * 7 * n for n in range(12) for m in range(0, 40, 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_tokenizer(model, seed):
    texts = made_up(seed)
    assert Transducer(Vocabulary.load(model)).count(texts).tolist() == expected(model, texts)


def test_texts_longer_than_a_block(model):
    texts = ["x" * _BLOCK + " " * 20 + "y" * 70_000, "", "one two " * 90_000, "tail"]
    assert Transducer(Vocabulary.load(model)).count(texts).tolist() == expected(model, texts)


def test_states_are_forgotten_beyond_the_limit(model, monkeypatch):
    monkeypatch.setattr("marketledger.llm.token_counts.MOST_STATES", 100)
    monkeypatch.setattr("marketledger.llm.token_counts._BLOCK", 1000)
    texts = made_up(3)
    assert Transducer(Vocabulary.load(model)).count(texts).tolist() == expected(model, texts)


def test_table(spark, model):
    texts = [None, "", " ", "Ünï code", "<s> text </s>", "same", "same"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, model).collect()}
    wanted = expected(model, [t or "" for _, t, _ in rows])
    assert got == {i: (len((t or "").encode()), n) for (i, t, _), n in zip(rows, wanted)}
    assert count_tokens(docs.limit(0), model).count() == 0
