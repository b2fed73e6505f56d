"""Largest products, aligned tokens and collocations against plain versions.

All texts, ids and vectors are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from passbook.llm import alignment, phrases, topk

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


# --------------------------------------------------------------------------- largest products

def products(rows: list[tuple[int, list[float]]], k: int) -> list[tuple[int, int, int, int]]:
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    limit = 2 ** 63 - 1
    found = []
    for i in whole:
        if i % 20 == 0:
            scores = sorted((-max(-limit - 1, min(limit, sum(a * b for a, b in zip(whole[i], v)))), j)
                            for j, v in whole.items() if j != i and len(v) == len(whole[i]))
            found += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("dims", [1, 3, 16, 70])
def test_largest_products_equal_all_pairs(spark, monkeypatch, dims):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 40)
    rng = np.random.default_rng(dims)
    vectors = rng.normal(0, 0.1, (300, dims)) * rng.choice([0, 1, 1, 5], (300, 1))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = topk.largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 6)
    assert sorted(map(tuple, found.collect())) == products(rows, 6)


def test_largest_products_of_odd_rows(spark):
    sound = [(0, [1.0, -0.5]), (1, [0.0, 0.0]), (20, [3e9, 1.0]), (21, [4e9, -2.0]), (40, [1.0]), (60, []), (61, [])]
    odd = [(2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (0, [1.0, -0.5]), (1, [1.0, 0.0])]
    rows = spark.createDataFrame([(*r, 7, 0.5) for r in sound + odd], "vec_id long, embedding array<double>, rank int, score double")
    found = topk.largest_products(rows, F.col("vec_id") % 20 == 0, 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == products(sound, 5)
    assert topk.largest_products(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


# --------------------------------------------------------------------------- aligned tokens

@pytest.mark.parametrize("piece", [1, 3, 64])
def test_merged_ends_equal_a_plain_merge(piece):
    rnd = random.Random(piece)
    for _ in range(60):
        end = rnd.randint(1, 200)
        a, b = (sorted({*rnd.sample(range(1, end + 1), rnd.randint(1, end)), end}) for _ in range(2))
        i = j = 0
        links, common = [], []
        while i < len(a):
            links.append((i, j))
            done = a[i], b[j]
            i, j = i + (done[0] <= done[1]), j + (done[1] <= done[0])
            if done[0] == done[1]:
                common.append((i, j))
        found = [x.tolist() for x in alignment.merge_ends(np.array(a), np.array(b), piece)]
        assert list(zip(*found[:2])) == links and list(zip(*found[2:])) == common


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    parts = ["the ", "The", "house", " of", "  ", "\n", "\t", "é", "é", "日本語", "'s", "12", "!?", "<s>", "<|endoftext|>", "▁", "🙂", "zzzz"]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 30))) for _ in range(80)] + [None, "", "a", "very long word " * 3_000]


def links_of(text: str | None, byte_level: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> tuple[list, list, list, list]:
    """Tokens, groups and links by comparing every byte's tokens. Byte-level
    offsets are those of the library's own decoder."""
    if not text:
        return [], [], [], []
    letters = alignment.byte_letters()
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, b)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], []
    at_a, at_b = ([k for k, t in enumerate(tokens) for _ in t] for tokens in (a_bytes, b_bytes))
    links = sorted(set(zip(at_a, at_b)))
    cuts = [(at_a[k - 1] + 1, at_b[k - 1] + 1) for k in range(1, len(at_a) + 1)
            if k == len(at_a) or at_a[k] != at_a[k - 1] and at_b[k] != at_b[k - 1]]
    groups = [(a[i:x], b[j:y]) for (i, j), (x, y) in zip([(0, 0), *cuts], cuts)]
    return a, b, groups, [(a[i], b[j]) for i, j in links]


@pytest.mark.parametrize("held", [1_000_000, 40])
def test_aligned_tokens_equal_a_comparison_by_bytes(spark, texts, held):
    byte_level, pieces = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    byte_level.encode_special_tokens = True
    rows = spark.createDataFrame([(None if k == 3 else k // 2, t, 9, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_a int, links string")
    found = alignment.link_strength(alignment.aligned(rows, BYTE_FILE, PIECE_FILE), held).collect()
    plain = [links_of(t, byte_level, pieces) for t in texts]
    n = Counter(link for *_, links in plain for link in links)
    most = defaultdict(int)
    for (_, b), times in n.items():
        most[b] = max(most[b], times)
    expected = [(None if k == 3 else k // 2, len(a), len(b), len(groups), len(links),
                 ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
                 sum(n[link] == most[link[1]] for link in links), sum(n[link] for link in links))
                for k, (a, b, groups, links) in enumerate(plain)]
    got = [(r.id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_aligned_tokens_of_an_empty_table(spark, texts):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_strength(alignment.aligned(empty, BYTE_FILE, PIECE_FILE)).count() == 0


def test_byte_level_ids_equal_the_library(texts):
    model = Tokenizer.from_file(BYTE_FILE)
    model.encode_special_tokens = True
    for text in filter(None, texts):
        assert alignment.byte_level_tokens(BYTE_FILE).encode(text) == model.encode(text, add_special_tokens=False).ids


# --------------------------------------------------------------------------- collocations

def plain_collocations(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    count, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, n in count.items():
        known = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in known.items():
            around = [b for q, b in known.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 50 * a for b in around):
                score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(8)
    words = ["New", "york", "city", "the", "of", "É", "ÉTÉ", "x-y", "\xa0", "日本", "a", "b"]
    rows = [(k, "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\r\n"]) for _ in range(rnd.randint(0, 120))),
             rnd.choice(["en", "fr", None])) for k in range(150)]
    passage = "one passage that many rows of this table share word by word with no end in sight"
    return rows + [(k, passage, "en") for k in range(40)] + [(1, None, "en"), (2, "", None), (3, "no " * 9_000, "en"), (3, "no " * 9_000, "en")]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_plain_counts(spark, corpus, longest):
    rows = spark.createDataFrame([(*r, 5, 0.5) for r in corpus], "doc_id long, text string, lang string, rank int, n double").repartition(5)
    found = phrases.collocations(rows, longest, least=4, top=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(corpus, longest, 4, 50)
    assert phrases.collocations(rows.limit(0), longest).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_019, 3_000_000_000_021, 7_000_000_000_001
    score = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(F.expr(phrases.SCORE)).first()[0]
    assert score == 1_000_000 * a * a // (left * right)


def test_chunks_hold_every_phrase_once():
    rnd = random.Random(2)
    words = [rnd.choice("abcdefg") * rnd.randint(1, 3) for _ in range(2_000)]
    chunks = [c.decode().split(" ") for c in phrases.parse(" ".join(words).encode(), 3)]
    assert len(chunks) > 20
    assert [w for c in chunks for w in c[:-2]] == words
    assert all(a[-2:] == b[:2] for a, b in zip(chunks, chunks[1:]))
