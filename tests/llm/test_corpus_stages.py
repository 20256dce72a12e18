"""The stages of the training corpus on small tables with few labels, shared ids and repeated rows."""

import os

import corpus_pipeline
from hallscope.llm.labelled import labelled_sample
from pyspark.sql import functions as F


def test_sample_holds_only_documents_at_hand(spark):
    docs = spark.range(20).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = spark.range(5000).selectExpr("id as doc_id", "cast(id >= 10 as int) as toxic")
    sample = labelled_sample(docs, labels, "toxic", F.lit(False), per_class=5)
    assert sorted(sample.column("label").to_pylist()) == [0] * 5 + [1] * 5
    assert set(sample.column("weight").to_pylist()) == {2.0}


def test_documents_stay_where_no_toxic_text_is_known(spark, tmp_path):
    docs = spark.range(20).selectExpr("id as doc_id", "concat('text ', id) as text")
    spark.range(20).selectExpr("id as doc_id", "0 as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_civil(spark, docs, str(tmp_path)).count() == 20


def test_documents_stay_where_labelled_texts_have_no_letter(spark, tmp_path):
    docs = spark.range(20).selectExpr("id as doc_id", "concat('12 ', id) as text")
    spark.range(20).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_civil(spark, docs, str(tmp_path)).count() == 20


def test_one_of_each_group_stays_and_no_other_text_goes(spark):
    copy, other = "the same text in many rows", "a text of its own that no other row has"
    rows = [(3, copy, "en"), (5, copy, "de"), (5, other, "en"), (None, copy, "en"), (None, "nameless but unique words here", None),
            (7, other + " or", "x"), (8, "", "en"), (8, "", "en"), (9, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted(
        [("3", copy), ("5", other), ("None", "nameless but unique words here"), ("8", ""), ("9", "")])


def test_all_stages_keep_whole_texts_once(spark, data_root):
    """Every document that is packed is whole, and no other packed document has its text."""
    data_dir = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, data_dir).collect()
    packed = {r.doc_id for r in rows}
    assert packed and packed < set(docs)
    assert len({docs[i].text for i in packed}) == len(packed)
    for i in packed:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
