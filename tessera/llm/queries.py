"""The text-corpus jobs, one function per job taking ``(spark, data_dir)``."""

from __future__ import annotations

from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (alignment, bpe, jaccard_join, language_id, licenses, lm_scoring, manifest, mixing,
                         quality_classifier, token_counts, topk, warc)
from tessera.session import read_table


def token_id_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.recode_documents(docs)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256",
                          bpe.text_sha256(F.col("decoded")).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture of half as many words again takes, and where first."""
    docs = read_table(spark, data_dir, "documents")
    taken, _ = mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, repeat=2)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and the component of similar documents it belongs to."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.jaccard_components(docs, width=4, percent=85)


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives that it was written to."""
    index = warc.write_archives(read_table(spark, data_dir, "pages"), min_bytes=0)
    return warc.read_records(index, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring other vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices that each document holds."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words and of tokens under a unigram vocabulary."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token groups under two vocabularies, and how usual their links are."""
    columns = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string()}
    rated = alignment.rate_links(read_table(spark, data_dir, "documents").select("doc_id", "text"), group_digest, columns)
    return rated.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def group_digest(found: alignment.Alignment) -> tuple[int, int, int, str]:
    """Numbers of tokens and groups, and the digest of the groups' text, empty without tokens."""
    digest = sha256(found.groups().encode()).hexdigest() if len(found.a_ids) else ""
    return len(found.a_ids), len(found.b_ids), len(found.a_sizes), digest
