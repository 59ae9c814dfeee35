"""Every stage of the corpus pipeline on documents whose ids are null or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline


def prose(seed: int, words: int = 120) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(5000)}" for _ in range(words))


@pytest.fixture()
def result(spark, tmp_path):
    """Runs a stage on (doc_id, text) rows and counts the rows it returns."""
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def run(stage, pairs):
        docs = spark.createDataFrame([(k, text, "en", "web", len(text)) for k, text in pairs], "doc_id long, text string, lang string, source string, n_chars long")
        return Counter((r["doc_id"], r["text"]) for r in stage(spark, docs, str(tmp_path)).collect())

    return run


def test_quality_rules_judge_each_row(result):
    good = [(None, prose(1)), (None, prose(2)), (5, prose(3)), (5, prose(3)), *[(k, prose(k)) for k in range(10, 40)]]
    assert result(pipeline.keep_good_texts, [*good, (5, "too short"), (None, "too short")]) == Counter(good)


def test_one_of_similar_rows_is_kept(result):
    alone = [(None, prose(1)), (None, prose(2)), (5, prose(3)), (5, prose(4))]
    assert result(pipeline.keep_one_of_similar, [(None, prose(3)), *alone, (5, prose(4)), (None, prose(1))]) == Counter(alone)


def test_benchmark_copies_are_dropped_by_row(result):
    clean = [(None, prose(1)), (5, prose(2)), (5, prose(2))]
    copy = f"{prose(3)} {prose(99, 30)}"
    assert result(pipeline.drop_benchmark_copies, [*clean, (5, copy), (None, copy)]) == Counter(clean)


def test_personal_data_is_hidden_in_each_row(result):
    # Made-up addresses.
    rows = [(None, "to a@mail.example.com"), (5, "to b@mail.example.com"), (5, "to b@mail.example.com"), (5, "nothing"), (None, "none")]
    hidden = [(None, "to <email>"), (5, "to <email>"), (5, "to <email>"), (5, "nothing"), (None, "none")]
    assert result(pipeline.hide_personal_data, rows) == Counter(hidden)


def test_each_row_is_encoded(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (5, "c"), (5, "c"), (5, "d e f")], "doc_id long, text string")
    found = pipeline.encode_for_training(spark, docs, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in found) == {None: 1, 5: 3}
    assert len({r["decoded_sha256"] for r in found}) == 3


def test_the_whole_pipeline_on_documents_with_clashing_columns(spark, tmp_path):
    # Made-up documents: good ones, copies, a benchmark passage, an address and noise.
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [*[(k, prose(k)) for k in range(10, 40)], (None, prose(50)), (60, prose(10)), (61, f"{prose(3)} {prose(99, 30)}"), (62, f"{prose(62)} a@mail.example.com"), (63, "too short"), (None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _row long, spans string, _file string, _place int, __row int"
    docs = spark.createDataFrame([(k, text, "en", "web", len(text or ""), 7, "own", "f", 1, 2) for k, text in texts], schema)
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in found) == Counter([*range(10, 40), None, 62])
    stored = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, stored, str(tmp_path)).columns == docs.columns, name
    rows, key = pipeline.keyed(stored)
    assert rows.select(key).distinct().count() == len(texts)
    assert rows.orderBy(key).collect() == rows.orderBy(key).collect()


def test_the_pipeline_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
