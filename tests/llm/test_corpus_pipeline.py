"""The stages of the corpus pipeline, one after the other, on a small table."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clash = docs.selectExpr("*", "1 as row", "2 as quality", "3 as toxicity", "'a' as spans")
    left = [clash.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, clash, folder)
        assert result.columns == clash.columns, name
        clash = corpus_pipeline.stored(result, "test_stage")
        left.append(clash.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4] > 0.5 * left[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, clash, folder)
    assert packed.select("doc_id").distinct().count() == clash.select("doc_id").distinct().count()


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    rows = [(2, text), (2, text), (1, text), (None, text), (3, "x"), (3, "y"), (4, None), (5, "")]
    kept = corpus_pipeline.unique_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == ["(1, 'a b c d e f g h i j')", "(3, 'x')", "(3, 'y')", "(4, None)", "(5, '')"]
