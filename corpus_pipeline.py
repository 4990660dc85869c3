"""Corpus pipeline: from raw documents to an encoded training mixture.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last adds the token ids. Stages hand over Parquet tables, so a lost executor
repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, jaccard_join, mixing, quality_classifier, quality_rules
from tessera.session import fresh_path, materialize, read_table


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality_classifier.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score_quality(docs, model).where("predicted = 1").select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules.

    The rules are calibrated on the raw documents: those that an earlier stage has kept have
    hardly any bad ones left to learn from.
    """
    model = quality_rules.train_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return quality_rules.apply_rules(docs, model).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, null first.

    Near copies share at least 80 hundredths of their five-word shingles. Rows are told apart by
    a number, so that of repeated rows one stays and rows that share an id are judged one by
    one. Documents without words are nobody's copies and all stay.
    """
    rows = materialize(spark, docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")),
                       "corpus-rows")
    keyed = rows.select(F.struct("row.doc_id", "row_no").alias("doc_id"), "row.text")
    found = jaccard_join.jaccard_components(keyed, width=5, percent=80)
    copies = found.where("doc_id.row_no <> component_id.row_no").select("doc_id.row_no")
    return rows.join(copies, "row_no", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights, in mixture order.

    A document is there as often as the mixture takes its words, rounded: up to twice. One
    without words gives the mixture nothing and is left out.
    """
    _, parts = mixing.mix_sources(docs)
    return mixing.in_slot_order(docs, parts)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text, checked by decoding them."""
    decoded = bpe.recode_documents(docs)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.withColumn("exact", same).drop("decoded", "ids_sha256")


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("source_mixture", mix_to_weights),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
