"""Corpus operators against brute force, exact round trips and odd rows.

All texts, ids and pages are made up for the tests.
"""

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from passbook.llm import (
    byte_pairs, fingerprints, neighbours, packing, passages, quality, sharding, simhash, tokens, toxicity, warc,
)
from passbook.llm.components import components

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_FILE = os.path.join(FOLDER, "word_bpe_49k.json")
RANK_FILE = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ODD_PARTS = ["a", "The", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "'s", "1", "!", ",", "é", "é", "日本", "=" * 40, "İ", "x" * 70]


def odd_texts(n: int) -> list[str]:
    rnd = random.Random(3)
    return ["".join(rnd.choices(ODD_PARTS, k=rnd.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, an empty and a long text, copies, repeated rows, and columns
    named like those that operators add."""
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(3_000)]
    shared = " ".join(rnd.choices(words, k=60))
    texts = [" ".join(rnd.choices(words, k=200)) for _ in range(12)]
    rows = list(enumerate(texts)) + [
        (20, texts[0]), (21, texts[0] + " more"), (22, f"start {shared} end"), (23, f"other {shared} close"), (24, None), (25, ""),
        (26, " \n"), (27, " ".join(words * 8)), (28, "twice"), (28, "twice"), (None, "no id"), (None, None)]
    return spark.createDataFrame([(i, t, None if i == 3 else f"s{(i or 0) % 3}", -1, "x", 0.5) for i, t in rows],
                                 "doc_id long, text string, source string, rank long, shard string, score double").repartition(3).cache()


def test_near_duplicates_equal_all_pairs(spark, docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    known = [r for r in found if r.id is not None]
    lowest = {r.id: r.id for r in known}
    for _ in known:
        for a in known:
            for b in known:
                if bin((a.simhash ^ b.simhash) & (1 << 64) - 1).count("1") <= 3:
                    lowest[a.id] = min(lowest[a.id], lowest[b.id])
    assert {r.id: r.component_id for r in known} == lowest
    assert all(r.component_id is None for r in found if r.id is None)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_three_bits_apart_are_linked():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in base], dtype=np.uint64)
    prints = np.concatenate([base, base ^ flips])
    import pyarrow as pa
    batch = pa.record_batch([pa.array(prints.view(np.int64)), pa.array(np.arange(600))], names=["simhash", "node"])
    links = [pair for out in simhash._links(simhash._variants([batch])) for pair in zip(*(c.to_pylist() for c in out.columns))]
    assert {(k + 300, k) for k in range(300)} <= set(links)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(101, 100)], "node long, root long")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(1, 41)} | {(101, 100)}


def test_containment_follows_the_shared_part():
    rnd = random.Random(2)
    a, b = (bytes(rnd.choices(range(97, 123), k=20_000)) for _ in range(2))
    whole = fingerprints.fingerprint(a)
    assert fingerprints.likeness(whole, fingerprints.fingerprint(b"new start " + a)) > 0.95
    assert 0.65 < fingerprints.likeness(whole, fingerprints.fingerprint(a[:15_000] + b[:5_000])) < 0.85
    assert fingerprints.likeness(whole, fingerprints.fingerprint(b)) < 0.05
    assert fingerprints.likeness("", "") == 1.0 and fingerprints.fingerprint(b"") == ""
    assert [*fingerprints.chunk_ends(a)][-1] == len(a)


def test_packing_is_gapless_and_near_the_least_number(docs):
    rows = packing.packed_documents(docs, WORD_FILE, capacity=64).collect()
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= -(-sum(r.length for r in rows) // 64) + 1
    assert sum(r.piece == 0 for r in rows) == docs.count()
    assert packing.packed_documents(docs.limit(0), WORD_FILE).count() == 0


def test_word_tokens_equal_the_library():
    rnd = random.Random(11)
    letters = [chr(c) for c in (*range(0x21, 0x250), 0x300, 0x301, 0x331, 0x3A3, 0x9AF, 0x9BC, 0x9DF, 0x1100, 0x1161, 0xAC00, *[0x20] * 60)]
    texts = odd_texts(3_000) + ["".join(rnd.choices(letters, k=rnd.randint(1, 15))) for _ in range(5_000)]
    texts += ["\u09b9\u09df,", "H\u0331amza", "J\u030c", "\u039f\u0394\u039f\u03a3", "a\0b \0", "A\u0130B", "<|endoftext|>"]
    library = Tokenizer.from_file(WORD_FILE)
    library.encode_special_tokens = True
    found = tokens.word_tokenizer(WORD_FILE).encode(t.encode() for t in texts)
    for ids, text in zip(found, texts):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_shards_hold_the_mixture(spark, docs):
    rows = spark.range(1_000).select("id", F.when(F.col("id") < 600, "big").when(F.col("id") < 990, "small").alias("source"))
    placed = sharding.interleaved_shards(rows, 7).toPandas()
    assert placed.groupby("shard").size().between(142, 143).all()
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in placed.groupby("shard"))
    assert placed[placed.source == "big"].groupby("shard").size().between(84, 87).all()
    found = sharding.interleaved_shards(docs, 5)  # has columns named rank and shard
    assert found.columns == [*[c for c in docs.columns if c != "shard"], "shard", "slot"]
    assert found.count() == docs.count() and found.where("rank <> -1").count() == 0
    assert sharding.interleaved_shards(rows.limit(0), 5).count() == 0


def test_small_sources_are_spread_over_all_shards(spark):
    rows = spark.range(8_000).select("id", F.when(F.col("id") < 4_000, "big").otherwise(F.col("id").cast("string")).alias("source"))
    placed = sharding.interleaved_shards(rows, 8).toPandas()
    assert placed.groupby("shard").size().eq(1_000).all()
    assert placed[placed.source != "big"].groupby("shard").size().between(400, 600).all()


def test_fingerprints_are_compared_row_by_row(spark):
    rnd = random.Random(15)
    texts = [" ".join(rnd.choices("alpha beta gamma delta one two three".split(), k=400)) for _ in range(3)] + [None, ""]
    rows = [(k, a, b) for k, (a, b) in enumerate([*zip(texts, texts), (texts[0], texts[1]), (texts[0], texts[0] + " " + texts[2]), (texts[0], None)])]
    found = fingerprints.compared(spark.createDataFrame(rows, "id long, text string, other string"), "text", {"other": "near"}).collect()
    assert [r.near for r in sorted(found)[:5]] == [1.0] * 5
    for r, (_, a, b) in zip(sorted(found), rows):
        prints = [fingerprints.fingerprint((t or "").encode()) for t in (a, b)]
        assert [r.fingerprint, r.other_fingerprint, r.near] == [*prints, fingerprints.likeness(*prints)]
    near = {r.id: r.near for r in found}
    assert near[5] < 0.5 < 0.9 < near[6] and near[7] == 0


def test_quality_network_learns_and_reads_whole_texts(docs):
    rnd = random.Random(5)
    good = [" ".join(rnd.choices(["sea", "tree", "walk", "river", "stone"], k=rnd.randint(3, 400))).encode() for _ in range(200)]
    bad = [t.replace(b" ", b"%% ") + b"%%" for t in good]
    network = quality.train(good[:150] + bad[:150], [1] * 150 + [0] * 150)
    right = sum(network.score(t) > 0.5 for t in good[150:]) + sum(network.score(t) <= 0.5 for t in bad[150:])
    assert right >= 98
    assert network.score(good[0] * 2_000 + b" %%%%" * 200_000) < network.score(good[0] * 2_000)
    scored = quality.quality_scores(docs, network)
    assert scored.count() == docs.count() and scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.train([], []).score(b"any") == 0.5


def test_toxic_terms_are_found_in_disguise_and_not_in_exceptions(docs):
    rnd = random.Random(6)
    plain = [" ".join(rnd.choices([f"word{c}" for c in "abcdefghijklmnop"], k=60)) for _ in range(200)]
    toxic = [t.replace("wordc", "grobnik") for t in plain if "wordc" in t]
    lexicon = toxicity.learn([t.encode() for t in plain + toxic], [0] * len(plain) + [1] * len(toxic))
    assert lexicon.score("you gr0bnik") > 0.5 > lexicon.score("you walk")
    assert lexicon.score("what an 1D10T you are") > 0.5 > lexicon.score("put it in the trash can please")
    plain_score = lexicon.score("you idiot")
    for disguise in ("idi\u043et", "\uff49\uff44\uff49\uff4f\uff54", "\U0001d422\U0001d41d\U0001d422\U0001d428\U0001d42d", "\u00edd\u00ed\u00f6t", "id\u200biot"):
        assert lexicon.score(f"you {disguise}") == plain_score > 0.5, disguise
    scored = toxicity.toxicity_scores(docs, lexicon)
    assert scored.count() == docs.count() and scored.where("score BETWEEN 0 AND 1").count() == docs.count()


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(400, 16)).astype(np.float32)
    vectors[50:90] = vectors[10]  # ties
    rows = [(k, v.tolist(), -1) for k, v in enumerate(vectors)] + [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest(df, F.col("vec_id") % 10 == 0).toPandas()
    v = vectors.astype(float)
    norms = np.sqrt((v ** 2).sum(axis=1))
    for query in range(0, 400, 10):
        cosine = (v * v[query]).sum(axis=1) / (norms * norms[query])
        cosine[query] = -2
        assert found[found.query_id == query].sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(400), -cosine))[:5].tolist()
    assert set(found.query_id) == set(range(0, 400, 10))
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_archives_read_back(spark, tmp_path):
    page = "<p>" + "x" * 200
    rows = [(5, "u5", page), (3, "u3", page), (9, None, page), (1, "u1", "tiny"), (2, "u\r\n2", "tiny"), (4, "u4", None), (None, "u", page), (6, "u6", "é\r\n\r\n" * 90)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(df, str(tmp_path / "archives"))
    found = {r.page_id: r for r in warc.read_archives(index, str(tmp_path / "archives")).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {5: 3, 9: 3, 3: None, 1: None, 2: None, 4: None, None: None, 6: None}
    assert found[6].payload.decode() == rows[-1][2] and found[4].payload_bytes == 0 and found[9].payload_bytes == len(page)
    for path in (tmp_path / "archives").glob("*.zst"):
        with path.open("rb") as f:
            assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1")
    assert warc.write_archives(df.limit(0), str(tmp_path / "none")).count() == 0


def test_byte_pairs_equal_the_library_and_decode(docs):
    with open(RANK_FILE, "rb") as f:
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_pairs.encoder(RANK_FILE)
    rnd = random.Random(8)
    for text in [*odd_texts(3_000), "a" * 3_001, "".join(rnd.choices("abcdefgh", k=5_000))]:
        ids = np.frombuffer(bpe.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text), text
        assert bpe.decode(ids).decode() == text
    back = byte_pairs.decoded(byte_pairs.encoded(docs, RANK_FILE), RANK_FILE).collect()
    assert sorted(zlib.crc32(r.decoded) for r in back) == sorted(zlib.crc32((r.text or "").encode()) for r in docs.collect())


def test_repeated_passages_are_found_and_cut_once(docs):
    found = {(r.id, r.other): r for r in passages.repeated_passages(docs).collect()}
    assert (found[23, 22].start, found[23, 22].end, found[23, 22].similarity) == (1, 61, 1.0)
    assert found[20, 0].end == 200 and found[21, 0].end == 200
    assert {i for i, _ in found} == {20, 21, 23}
    cut = passages.without_repeats(docs, passages.repeated_passages(docs))
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[23] == "other close" and texts[20] == "" and texts[24] is None and len(texts[22].split()) == 62


def test_only_changed_texts_are_shuffled(spark, docs):
    plan = passages.without_repeats(docs, passages.repeated_passages(docs))._jdf.queryExecution().executedPlan().toString()
    unchanged = [line for line in plan.splitlines() if line.lstrip().startswith(":")]  # the first part of the union
    assert "Union" in plan and unchanged and not any("Exchange" in line and "hashpartitioning(doc_id" in line for line in unchanged)


def test_seeds_are_packed_in_the_order_of_the_texts():
    rnd = random.Random(4)
    texts = [" ".join(str(rnd.randrange(10**6)) for _ in range(300)).encode() for _ in range(30)]
    batch = pa.record_batch([pa.array(range(30), pa.int64()), pa.array(texts)], names=["id", "text"])
    for packed in passages._occurrences(40, 4)(iter([batch])):
        for data in packed.column(1).to_pylist():
            doc = passages._unpacked([data], "<i4", "u1", "<i8", "<i4")[2]
            assert (np.diff(doc) >= 0).all()


def test_changed_copies_are_one_passage(spark):
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(3_000)]
    first = rnd.choices(words, k=120)
    second = [*first[:30], "new", *first[30:70], "changed", *first[71:]]
    rows = [(1, " ".join(rnd.choices(words, k=50) + first)), (2, " ".join(second + rnd.choices(words, k=50))), (3, " ".join(rnd.choices(words, k=300)))]
    [found] = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (found.id, found.other, found.start, found.end) == (2, 1, 0, 121) and found.similarity > 0.95


def test_texts_that_go_in_circles_are_repeats(spark):
    turns = ["no"] * 70 + ["one", "two", "three"] * 30
    rows = [(1, " ".join(turns)), (2, " ".join(["some", "start", *turns])), (3, " ".join(["yes"] * 80))]
    [found] = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (found.id, found.other, found.start, found.end, found.similarity) == (2, 1, 2, 162, 1.0)


def found_passages(spark, texts: list[list[str]], parts: int = 1) -> list[tuple[int, int, int, int]]:
    """(id, start, end, other) of the passages of numbered texts."""
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return sorted((r.id, r.start, r.end, r.other) for r in passages.repeated_passages(rows.repartitionByRange(parts, "doc_id")).collect())


def test_passages_go_on_after_other_text(spark):
    rnd = random.Random(12)
    words = [f"w{i}" for i in range(3_000)]
    first, second = rnd.choices(words, k=60), rnd.choices(words, k=200)
    for gap in (14, 60):
        texts = [first + rnd.choices(words, k=gap) + second for _ in range(2)]
        assert found_passages(spark, texts) == [(1, 0, 60, 0), (1, 60 + gap, 260 + gap, 0)]


def test_a_passage_of_sentences_that_stand_elsewhere_is_found(spark):
    rnd = random.Random(13)
    words = [f"w{i}" for i in range(3_000)]
    passage = rnd.choices(words, k=60)
    texts = [rnd.choices(words, k=50) + part for part in (passage[:30], passage[30:], passage, passage)]
    for parts in (1, 4):
        assert found_passages(spark, texts, parts) == [(3, 50, 110, 2)]


def test_copies_with_one_word_in_five_changed_are_found(spark):
    """Every planted pair is at least 0.8 alike, counted word by word."""
    rnd = random.Random(14)
    words = [f"w{i}" for i in range(3_000)]
    texts, copies = [], []
    for every in (5, 6, 7, 8) * 15:
        passage = rnd.choices(words, k=50)
        start = rnd.randrange(every)
        copy = [f"new{k}" if k % every == start else w for k, w in enumerate(passage)]
        assert sum(a == b for a, b in zip(passage, copy)) >= 0.8 * 50
        texts.append(rnd.choices(words, k=60) + passage + rnd.choices(words, k=60))
        copies.append(rnd.choices(words, k=60) + copy + rnd.choices(words, k=60))
    assert {(i, other) for i, _, _, other in found_passages(spark, texts + copies)} == {(k + 60, k) for k in range(60)}


def test_every_copy_within_a_document_is_found(spark):
    rnd = random.Random(15)
    words = [f"w{i}" for i in range(3_000)]
    passage = rnd.choices(words, k=60)
    texts = [passage, passage + rnd.choices(words, k=90) + passage]
    for parts in (1, 2):  # read together and apart
        assert found_passages(spark, texts, parts) == [(1, 0, 60, 0), (1, 150, 210, 0)]


def test_a_phrase_before_a_passage_does_not_hide_it(spark):
    rnd = random.Random(16)
    words = [f"w{i}" for i in range(3_000)]
    phrase, firsts, copies = ["at", "the", "end"], [], []
    for k in range(8):
        passage = rnd.choices(words, k=7) + phrase + rnd.choices(words, k=80)
        firsts.append(rnd.choices(words, k=30) + passage)
        copies.append(rnd.choices(words, k=30) + phrase + rnd.choices(words, k=5) + passage)
    assert found_passages(spark, firsts + copies) == [(k + 8, 38, 128, k) for k in range(8)]


def test_rows_delivered_twice_stay_once(spark):
    rnd = random.Random(17)
    texts = [" ".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=80)) for _ in range(4)]
    rows = [(0, texts[0]), (0, texts[0]), (1, texts[1]), (2, texts[1]), (2, texts[1]), (3, None), (3, None), (None, texts[2]), (None, texts[3])]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(kept.collect(), key=str) == sorted([(0, texts[0]), (1, texts[1]), (3, None), (None, texts[2]), (None, texts[3])], key=str)


def test_chains_score_as_high_as_any(monkeypatch):
    """Against a plain search through all predecessors."""
    rnd = random.Random(12)
    for _ in range(150):
        runs = sorted({(rnd.randint(0, 60), rnd.randint(0, 60), rnd.randint(4, 12)) for _ in range(rnd.randint(2, 12))})
        best = []
        for i, j, n in runs:
            reach = [s - passages.GAP_COST * (i - x - m + 3 + j - y - m + 3) for s, (x, y, m) in zip(best, runs) if x + m - 3 <= i and y + m - 3 <= j]
            best.append(n + max([0, *reach]))
        found = passages.chains(runs)
        assert sorted(r for chain in found for r in chain) == runs
        first = found[0]
        gaps = sum(x - i - n + 3 + y - j - n + 3 for (i, j, n), (x, y, _) in zip(first, first[1:]))
        assert all(i + n - 3 <= x and j + n - 3 <= y for (i, j, n), (x, y, _) in zip(first, first[1:]))
        assert abs(sum(n for *_, n in first) - passages.GAP_COST * gaps - max(best)) < 1e-9
