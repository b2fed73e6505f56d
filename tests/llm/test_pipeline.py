"""Every stage of the corpus pipeline on a small table of made-up documents."""

import random

import corpus_pipeline
import pytest

from passbook.sources.tables import shared_copy

#: Ids of planted documents; those below are plain ones to learn from.
JUNK, TOXIC, FIRST, COPY, QUOTING, EMPTY, MISSING = range(1_000, 1_007)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd = random.Random(21)
    words = ["".join(rnd.choices("abcdefghijklmnoprstuvw", k=rnd.randint(3, 8))) for _ in range(2_000)]
    texts = [rnd.choices(words, k=150) for _ in range(400)]
    rows, labels = [], []
    for i, text in enumerate(texts):
        good, toxic = i % 4 != 0, i % 4 == 1
        line = " ".join([*text[:75], *["you grobnik"] * toxic, *text[75:]])  # a made-up insult
        rows.append((i, line if good else line.replace(" ", " %%## ")))
        labels.append((i, int(good), int(toxic)))
    passage = rnd.choices(words, k=90)
    first = passage + rnd.choices(words, k=400)
    rows += [(JUNK, " %%## ".join(rnd.choices(words, k=150))), (TOXIC, " ".join(rnd.choices(words, k=60)) + " you grobnik you grobnik"),
             (FIRST, " ".join(first)), (COPY, " ".join(first)), (QUOTING, " ".join(["before", *passage, *rnd.choices(words, k=200)])),
             (EMPTY, ""), (MISSING, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "web", len(t or ""), -7.0, "x") for i, t in rows],
                          "doc_id long, text string, source string, n_chars long, score double, id string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = shared_copy(stage(spark, docs, folder), "stage")
        assert docs.columns == before and docs.where("score <> -7").count() == 0
        kept.append({r.doc_id: r for r in docs.collect()})
    good, civil, single, cut = kept
    assert JUNK not in good and {TOXIC, FIRST, COPY, QUOTING} <= set(good)
    assert sum(i % 4 != 0 for i in good if i < 400) >= 290 and sum(i % 4 == 0 for i in good if i < 400) <= 5
    assert set(good) - set(civil) >= {TOXIC} and {FIRST, COPY, QUOTING} <= set(civil)
    assert sum(i % 4 > 1 for i in civil if i < 400) >= 190 and sum(i % 4 == 1 for i in civil if i < 400) <= 5
    assert FIRST in single and COPY not in single and QUOTING in single
    assert cut[FIRST].text == single[FIRST].text and len(cut[QUOTING].text.split()) == 201
    assert set(cut) == set(single) and all(r.n_chars == len(r.text) for r in cut.values() if r.text is not None)
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == set(cut)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_an_empty_corpus_gives_no_sequences(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
