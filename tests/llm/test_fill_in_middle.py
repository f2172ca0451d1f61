"""Fill-in-the-middle texts, compared with a loop over characters."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from marketledger.llm.fill_in_middle import fill_in_middle, restored

# Made-up texts: every length around a 64-bit word, letters of one to four bytes.
LETTERS = "abzAZ@[`{ \n09éß日\U0001F600"
TEXTS = [None, "", "a", "é", "<P>", "a <S> b", "x<M", "word " * 5000]
TEXTS += ["".join(random.Random(n).choices(LETTERS, k=n % 40)) for n in range(400)]


def rearranged(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    cuts = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    first, second = sorted(c % (len(units) + 1) for c in cuts[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or cuts[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if cuts[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id at all", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string")


def test_equals_a_loop_over_characters(docs):
    got = {r.doc_id: tuple(r)[1:] for r in fill_in_middle(docs).collect()}
    assert got == {r.doc_id: rearranged(r.doc_id, r.text or "") for r in docs.collect()}
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}


def test_texts_can_be_restored(docs):
    back = fill_in_middle(docs).select("doc_id", restored(F.col("output"), F.col("form")).alias("text"))
    assert {r.doc_id: r.text for r in back.collect()} == {r.doc_id: r.text or "" for r in docs.collect()}


def test_empty_table(docs):
    assert fill_in_middle(docs.limit(0)).count() == 0
