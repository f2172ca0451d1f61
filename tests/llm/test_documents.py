"""Document operators on small made-up texts, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pytest

from marketledger.llm import decontamination, fingerprints, language_model, near_duplicates, packing, passages, quality, sharding, toxicity, warc
from marketledger.llm.text import document_words
from marketledger.session import fresh_location

# Made-up words: every test text is drawn from them.
WORDS = [a + b for a in "ba ce di fo gu ha ki lo mu ne".split() for b in "ran tel mis dor pun vek sol jat wim rab".split()]
ODD = [None, "", " \t\n", "one", "Ünï 　 code", "same same same same same same"]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents with columns whose names clash with those that operators add."""
    rows = [(i, t, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long")


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(i, 120) for i in range(4)]
    texts = ODD + base + [edited(b, n) for b in base for n in (15, 40, 70, 119)] + [base[0], base[0].upper(), "one", *ODD[:2]]
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicates(table(spark, texts), percent=85, shingle_words=3).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    ]


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("size", [100, 1000, 5000, 40000])
def test_sketches_keep_pairs_at_the_threshold(percent, size):
    random_sets = np.random.default_rng(size)
    for _ in range(50):
        union = np.unique(random_sets.integers(0, 2**64, size, dtype=np.uint64))
        apart = random_sets.permutation(size)[: size * (100 - percent) // 100]
        blocks = []
        for i, left_out in enumerate((apart[::2], apart[1::2])):
            own = np.delete(union, left_out)
            sketch, samples = near_duplicates._odd_sketch(own)
            member = {"first": i, "component": i, "samples": samples, "sketch": sketch.tolist(), "bands": [7], "shingles": own.view(np.int64).tolist()}
            blocks.append([[member]])
        batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([1]), *map(pa.array, blocks)], ["bucket", "largest", "outside", "all"])
        assert [b.to_pylist() for b in near_duplicates._joining_links([batch], percent)] == [[{"a": 0, "b": 1}]]


@pytest.mark.parametrize("block", [4, 1024])
def test_a_group_of_copies_is_joined_by_few_links(block, monkeypatch, spark):
    """Chains of texts that drift apart word by word: the components of a brute-force
    comparison, whatever the size of the blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 9000, 200)
    texts, sets = [], []
    for i in range(120):
        if i % 30 == 0:
            words = base.copy()
            words[i // 30 :: 20] = i
        words[rng.integers(200)] = 9000 + i
        texts.append(" ".join(map(str, words)))
        sets.append(shingles(texts[-1], 3))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    got = near_duplicates.near_duplicates(table(spark, texts), percent=85, shingle_words=3).collect()
    assert [r.component_id for r in sorted(got)] == group


def test_packing_places_every_token_once(spark):
    docs = table(spark, [*ODD, *(prose(i, 50 * i) for i in range(40))]).withColumn("source", (sharding.F.col("doc_id") % 3).cast("string"))
    path = packing.tokenizer_file()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID] for r in docs.collect()}
    for targets in (None, {"0": 0.6}):
        pieces = packing.pack(docs, path, targets).collect()
        read = {i: [] for i in ids}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            assert p.start == len(read[p.doc_id]) and p.doc_tokens == len(ids[p.doc_id])
            read[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        assert read == ids
        filled = {}
        for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert p.offset == filled.get(p.sequence_id, 0)
            filled[p.sequence_id] = p.offset + p.length
        assert set(filled) == set(range(len(filled)))
        assert all(filled[i] == packing.SEQUENCE_TOKENS for i in range(len(filled) - 1))
    first = [p for p in pieces if p.sequence_id < 3]
    share = sum(p.length for p in first if p.doc_id % 3 == 0) / sum(p.length for p in first)
    assert abs(share - 0.6) < 0.1


def test_repeated_passages_are_found_and_cut(spark):
    shared = prose(90, 80)
    texts = [*ODD, f"{prose(1, 60)} {shared} {prose(2, 60)}", prose(3, 100), f"{prose(4, 70)} {edited(shared, 25)} {prose(5, 30)}", f"{shared}"]
    n = len(ODD)
    found = {r.doc_id: r for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert set(found) == {n + 2, n + 3} and {r.source_id for r in found.values()} == {n}
    assert (found[n + 3].start_word, found[n + 3].end_word) == (0, 80)
    assert (found[n + 2].start_word, found[n + 2].source_start, found[n + 2].matched_words) == (70, 60, 77)
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(table(spark, texts)).collect()}
    assert set(left) == set(range(n + 3))
    assert [left[i] for i in range(n + 2)] == texts[: n + 2]
    assert not passages.repeated_passages(table(spark, [])).collect()


def test_every_passage_of_two_documents_is_found(spark):
    short, first, second = prose(91, 30), prose(92, 70), prose(93, 80)
    texts = [f"{short} {prose(1, 40)} {first} {prose(2, 60)} {second}", f"{short} {prose(3, 45)} {first} {prose(4, 50)} {second}"]
    found = passages.repeated_passages(table(spark, texts)).collect()
    assert sorted((r.start_word, r.end_word, r.source_start, r.source_end) for r in found) == [(75, 145, 70, 140), (195, 275, 200, 280)]


@pytest.mark.parametrize("every", [8, 10])
def test_often_edited_passages_are_found(spark, every):
    texts = [prose(i, 80) for i in range(100, 140)]
    copies = [f"{prose(i, 60)} {edited(t, every)} {prose(i + 50, 60)}" for i, t in enumerate(texts)]
    found = {(r.doc_id, r.source_id): r.matched_words for r in passages.repeated_passages(table(spark, texts + copies)).collect()}
    seeded = [i for i, t in enumerate(texts) if set(seeds_of(t)) & set(seeds_of(copies[i]))]
    assert len(seeded) > 30 and set(found) == {(i + 40, i) for i in seeded}
    assert min(found.values()) >= 80 - 80 // every - 4


def seeds_of(text: str) -> list[int]:
    words = next(passages.document_words([text.encode()]))
    return passages.seeds(words)[0].tolist()


def test_passages_of_frequent_lines_are_found(spark):
    lines = [prose(i, 30) for i in range(200, 240)]
    both = [f"{a} {b}" for a, b in zip(lines[::2], lines[1::2])]
    texts = lines + [f"{prose(i, 40)} {t} {prose(i + 50, 40)}" for i, t in enumerate(both + both)]
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert found == {(60 + i, 40 + i) for i in range(20)}


def test_documents_without_id_are_dropped_too(spark):
    item, other = prose(300, 40), prose(301, 60)
    rows = [(1, other), (None, other), (None, f"{other[:50]} {item}"), (None, prose(302, 60)), (None, None), (2, item), (3, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    assert order(decontamination.drop_contaminated(docs, benchmark)) == sorted((rows[i] for i in (0, 1, 3, 4, 6)), key=str)
    assert order(near_duplicates.drop_near_duplicates(docs)) == sorted((rows[i] for i in (0, 2, 3, 4, 5)), key=str)


def test_archives_round_trip(spark):
    long = "<p>" + "ä" * 80
    html = [long, None, "short", "short", long, prose(1, 4000), "\r\n\r\n" * 40]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://example.com/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = "file://" + fresh_location(spark, "warc").removeprefix("file:").removeprefix("//")
    index = warc.write_bundles(pages, folder)
    got = {int(r.page_id): r for r in warc.read_bundles(index, folder).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", "0") if i == 4 else ("response", None))
        assert i == 4 or bytes(got[i].payload) == payload
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    with fs.open_input_file(f"{path}/{index.first().bundle}") as bundle:  # any reader can unpack the whole file
        assert warc.zstandard.ZstdDecompressor().stream_reader(bundle, read_across_frames=True).read(8) == b"WARC/1.1"


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_separate_held_out_documents(spark, label):
    # Made-up classes: symbols behind every word, or one bad word among harmless ones.
    rows = []
    for i in range(400):
        text, odd = prose(i, 40 + i % 60), i % 4 == 0
        if odd:
            text = text.replace(" ", "## ") if label == "quality" else f"{text} nastyword {prose(i + 999, 9)}"
        rows.append((i, text, int(odd) if label == "toxic" else int(not odd)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, v) for i, _, v in rows] + [(5000, None)], f"doc_id long, {label} int")
    module = quality if label == "quality" else toxicity
    model = module.train(docs, labels, (4, 2))
    scored = quality.score_quality(docs, model) if label == "quality" else toxicity.score_toxicity(docs, model)
    scores = {r.doc_id: r.quality_score if label == "quality" else r.score for r in scored.collect()}
    held_out = [(scores[i] >= 0.7) == bool(v) for i, _, v in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean(held_out) > 0.98 and all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, None)]])
def test_classifiers_without_both_classes(spark, known):
    docs = table(spark, ODD)
    for module, name in ((quality, "quality"), (toxicity, "toxic")):
        labels = spark.createDataFrame(known, f"doc_id long, {name} int")
        model = module.train(docs, labels, (4, 2))
        scored = module.score_quality(docs, model) if name == "quality" else module.score_toxicity(docs, model)
        assert scored.count() == len(ODD)


def test_markers_of_the_tokenizer_are_tokens_only_as_spelt():
    cache = packing.WordIds(packing.tokenizer_file())
    for text in ("a <|ENDOFTEXT|> b", "a <|endoftext|> b", "x<|endoftext|>Y <|EndOfText|>", "<|endoftext|><|startoftext|> end"):
        ids = cache.encode(text.encode())[0]
        assert ids.tolist() == cache.tokenizer.encode(text, add_special_tokens=False).ids


def test_unseen_words_are_encoded_together():
    """Made-up words, some with a marker of the tokenizer inside."""
    cache = packing.WordIds(packing.tokenizer_file())
    tokenizer, texts = cache.tokenizer, []

    class Counted:
        token_to_id = tokenizer.token_to_id

        def encode_batch_fast(self, batch, **options):
            texts.extend(batch)
            return tokenizer.encode_batch_fast(batch, **options)

    cache.tokenizer = Counted()
    plain = " ".join(f"wörd{i}x, {i}" for i in range(2000))
    for text in (plain, plain.replace("1x", "<|endoftext|>y"), "one", "<|endoftext|>"):
        ids, _, sizes = cache.encode(text.encode())
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert sizes.tolist() == [len(tokenizer.encode(word, add_special_tokens=False).ids) for word in text.split()]
        if text is plain:
            assert len(texts) < 100


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 20_000)
    pages = spark.createDataFrame([(i, None, prose(i, 300) * 50) for i in range(100)], "page_id long, url string, html string")
    folder = "file://" + fresh_location(spark, "warc").removeprefix("file:").removeprefix("//")
    records = warc.read_bundles(warc.write_bundles(pages, folder), folder)
    tasks = records.select(sharding.F.spark_partition_id().alias("task"), "page_id").collect()
    assert len({r.task for r in tasks}) > 3 and {int(r.page_id) for r in tasks} == set(range(100))


def test_segments_are_maximal():
    assert toxicity.segments(np.array([3, 5, 400]), np.array([2.0, 3.0, 1.0])) == [(3, 5, 4.75), (400, 400, 1.0)]


def test_segments_equal_brute_force():
    """The best segment of a text, then the best ones before and after it, and so on."""

    def best_first(values, start=0):
        sums = np.concatenate([[0], np.cumsum(values)])
        spans = [(round(sums[j] - sums[i], 6), i - j, -i) for i in range(len(values)) for j in range(i + 1, len(sums))]
        score, length, first = max(spans, default=(0, 0, 0))
        if score <= 0:
            return []
        i, j = -first, -first - length
        return [*best_first(values[:i], start), (start + i, start + j - 1, score), *best_first(values[j:], start + j)]

    draw = np.random.default_rng(7)
    for _ in range(60):
        values = np.full(int(draw.integers(1, 30)), -toxicity.WORD_COST)
        places = np.flatnonzero(draw.random(len(values)) < 0.3)
        values[places] = draw.uniform(0.05, 1, len(places))  # no ties
        found = sorted((first, last, round(score, 6)) for first, last, score in toxicity.segments(places, values[places]))
        assert found == best_first(values)


def test_segment_search_is_linear():
    scattered = np.arange(200_000) * 9
    assert len(toxicity.segments(scattered, np.full(len(scattered), 2.0))) == len(scattered)


def test_likelihoods(spark):
    docs = table(spark, [*ODD, *(prose(i, 200) for i in range(30)), "zzxqj qqqzz"])
    got = {r.doc_id: r for r in language_model.score_texts(docs, sharding.F.col("doc_id") < 30).collect()}
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = {}
    for i in range(30):
        for w in words[i]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in ws)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(w in counts for w in ws))
    assert got[32].score > -1.05 * 200 * np.log10(len(WORDS))  # close to the entropy of 200 random words
    assert got[len(ODD) + 30].score < -8


def tree_log10(texts, training):
    """Log10-probability of each text, with every node of the tree computed from scratch."""
    depth = language_model.DEPTH
    streams = [b" " * depth + b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    seen = [(s[i - depth : i], f"{s[i]:08b}") for s, learn in zip(streams, training) if learn for i in range(depth, len(s))]

    def follow(rows, n, done, context=None, bit=None):
        """The weighted log-probability of the rows' next bits, and the chance of ``bit``."""
        ones = sum(b[done] == "1" for _, b in rows)
        zeros = len(rows) - ones
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(len(rows) + 1) - math.log(math.pi)
        chance = ((ones if bit == "1" else zeros) + 0.5) / (len(rows) + 1)
        if n == depth:
            return own, chance
        parts = {}
        for c, b in rows:
            parts.setdefault(c[-n - 1], []).append((c, b))
        longer = {byte: follow(part, n + 1, done, context, bit) for byte, part in parts.items()}
        weighted = np.logaddexp(own, sum(w for w, _ in longer.values())) - math.log(2)
        own_share = math.exp(own - math.log(2) - weighted)
        return weighted, own_share * chance + (1 - own_share) * longer.get(context[-n - 1], (0, chance))[1]

    scores = []
    for s in streams:
        total = 0.0
        for i in range(depth, len(s)):
            bits = f"{s[i]:08b}"
            for done in range(8):
                rows = [(c, b) for c, b in seen if b[:done] == bits[:done]]
                total += math.log10(follow(rows, 0, done, s[i - depth : i], bits[done])[1] if rows else 0.5)
        scores.append(total)
    return scores


@pytest.mark.parametrize("frequent", [0, 40, 10_000])
def test_context_tree_equals_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    texts = [*ODD, "the cat sat on the mat", "The  cat sat", "a rat sat", "the bat", "the cat sat on the mat", "zzz \x00\x00\x00\x00\x00\x00 the"]
    got = language_model.score_texts(table(spark, texts), sharding.F.col("doc_id") % 3 != 1).collect()
    assert [r.score for r in sorted(got)] == pytest.approx(tree_log10(texts, [i % 3 != 1 for i in range(len(texts))]))


def test_without_training_texts_every_bit_costs_one_bit(spark):
    got = language_model.score_texts(table(spark, [None, "ab c"]), sharding.F.lit(None).cast("boolean")).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0)] * 2
    assert [r.score for r in sorted(got)] == pytest.approx([-8 * math.log10(2), -40 * math.log10(2)])


def test_benchmark_items_are_found_despite_substitutions(spark):
    item, other = prose(7, 30), prose(8, 30)
    docs = table(spark, [*ODD, f"{prose(1, 50)} {edited(item, 10)} {prose(2, 9)}", prose(3, 90), other.upper()])
    items = spark.createDataFrame([(1, item), (2, other), (3, "one"), (4, None), (5, "")], "item_id long, text string")
    got = [(r.doc_id, r.item_id, r.shared_words, r.start_word) for r in decontamination.contaminated(docs, items).collect()]
    assert sorted(got) == [(len(ODD), 1, 27, 50), (len(ODD) + 2, 2, 30, 0)]
    assert decontamination.drop_contaminated(docs, items).count() == len(ODD) + 1


def test_shards_move_only_into_the_new_one(spark):
    rows = sharding.shard_documents(table(spark, ODD * 40), shards=5).collect()
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 20


def test_fingerprints(spark):
    text = prose(1, 900)
    docs = table(spark, [*ODD, text, prose(2, 300), text])
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for i, r in got.items():
        following, half = texts[i - 1 if i else len(texts) - 1], len(texts[i]) // 2
        expected = texts[i][: len(texts[i]) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(texts[i]), hashlib.sha256(expected.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and (r.fingerprint == "") == (not texts[i].split(None))
    n = len(ODD)
    assert got[n].fingerprint == got[n + 2].fingerprint and 0.2 < got[n].near_edited < 0.6 and got[n].near_next == 0


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    """Each made-up text has its own size, so a document left out changes the mean."""
    rows = [(i, prose(i, 20 + i), i % 3 > 0) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows], "doc_id long, quality int")
    seen = []
    fit = quality.fit_ranking
    monkeypatch.setattr(quality, "fit_ranking", lambda rows: seen.append(rows.count()) or fit(rows))
    ranking = quality.train(docs, labels, (4, 2))
    kept = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 != 2]
    assert seen == [len(kept)]
    assert ranking.mean[0] == pytest.approx(np.mean([np.log1p(20 + r[0]) for r in kept]))


def test_contamination_search_keeps_rows_small(spark):
    """A made-up text that repeats one benchmark item throughout gives one row for it."""
    item = prose(1, 60)
    items = spark.createDataFrame([(0, item), (1, prose(2, 40))], "item_id int, text string")
    docs = table(spark, [" ".join([item] * 2000), " ".join(item.split()[:20])])
    assert [tuple(r) for r in decontamination.contaminated(docs, items).collect()] == [(0, 0, 60, 60, 0)]
    numbered = items.select("item_id", decontamination._words("text").alias("item"), sharding.F.col("item_id").alias("number"))
    places = decontamination._places(docs, numbered)
    assert places.count() <= 2001 * len(decontamination.MASKS) and places.agg({"start_word": "max"}).first()[0] == 1999 * 60


def test_benchmark_items_are_found_at_the_edges_without_python_workers(spark):
    words = [f"word{n}" for n in range(20)]
    benchmark = spark.createDataFrame([("item", " ".join(words))], "item_id string, text string")
    texts = [(1, " ".join(words[6:] + ["more"] * 30)), (2, " ".join(["more"] * 30 + words[:14])), (3, " ".join(words[:9]))]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert sorted(tuple(r) for r in found.collect()) == [(1, "item", 20, 14, -6), (2, "item", 20, 14, 30)]
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
