"""The corpus pipeline on small made-up documents."""

import pytest

import corpus_pipeline as pipeline

PLAIN = "stone river light under the old bridge where quiet water turns {} and one more boat goes home before the rain comes over the far hills"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, PLAIN.format(" ".join(f"w{k}x{j}" for j in range(40))), "en", f"site{k % 14}", 0, "clash", "clash") for k in range(120)]
    rows += [(200 + k, rows[k][1] if k < 5 else rows[k][1] + " end", "en", "site1", 0, None, None) for k in range(10)]
    rows += [(300 + k, f"### $$$ {rows[k][1]} ### $$$", "en", "site2", 0, None, None) for k in range(60)]
    rows += [rows[0], (400, None, None, None, None, None, None), (401, "", "en", None, 0, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, predicted string, key string").write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] < 300)) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES:
        before, docs = docs, pipeline.materialise(stage(spark, docs, folder), "test")
        if name != "packing":
            assert docs.columns == before.columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not {*range(300, 360)} & kept["quality classifier"] and {*range(120)} <= kept["quality classifier"]
    assert kept["line dedup"] == kept["quality classifier"]
    assert {*range(120)} <= kept["near duplicates"] and not {*range(200, 210)} & kept["near duplicates"]
    assert kept["packing"] == kept["source mix"] <= kept["near duplicates"]


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, docs, folder).count() for _, stage in pipeline.STAGES] == [0] * 5


def test_one_of_near_copies_stays_whatever_their_ids(spark, folder):
    texts = [PLAIN.format("a b c"), PLAIN.format("a b c") + " end", PLAIN.format("a b c") + " stop"]
    for ids in [(None, None, None), (4, 4, 4), (None, 4, 5)]:
        docs = spark.createDataFrame([(k, t, "s") for k, t in zip(ids, texts)] * 2, "doc_id long, text string, source string")
        assert pipeline.keep_one_of_near_duplicates(spark, docs, folder).count() == 1
