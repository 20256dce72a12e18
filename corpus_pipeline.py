"""A training corpus from raw documents, in four stages.

Documents of low quality go, then toxic ones, then all but one of each group of near duplicates.
What stays is encoded and packed into sequences of 2048 tokens.  Every stage reads all that the
one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.line_quality import score_quality
from hallscope.llm.ngram_join import ngram_jaccard_groups
from hallscope.llm.packing import pack, token_pieces
from hallscope.llm.tokens import tokenizer_path
from hallscope.llm.toxicity import score_toxicity
from hallscope.operators.joins import bounded_broadcast
from hallscope.session import materialize
from hallscope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose lines are likelier good than bad."""
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(False))
    return scored.where("score >= 0.5").select(docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a toxic passage.

    A score of 0.5 speaks neither way.  All documents have it, and stay, where labels of one kind are missing.
    """
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(False))
    return scored.where("score <= 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    A document is known by its id and its text, so different texts that share an id, or have none, are
    judged apart.  Rows that repeat both are one document.
    """
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_document", key)
    groups = materialize(ngram_jaccard_groups(keyed, "_document"), "groups")
    others = bounded_broadcast(groups.where("_document <> component_id").select("_document").distinct())
    kept = keyed.join(others, "_document", "left_anti")
    repeated = bounded_broadcast(groups.groupBy("_document").count().where("count > 1").select("_document"))
    return kept.join(repeated, "_document", "left_anti").unionByName(
        kept.join(repeated, "_document", "left_semi").dropDuplicates(["_document"])).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack(token_pieces(docs, tokenizer_path("byte_bpe_50k.json")))


STAGES = [("quality", keep_good), ("toxicity", keep_civil), ("near duplicates", keep_one_of_each), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
