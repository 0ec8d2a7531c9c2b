"""The operators of this package over a tables folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.alignment import align_tokenizers, default_tokenizers
from riverbed.llm.decontaminate import benchmark_hits
from riverbed.llm.near_duplicates import near_duplicates
from riverbed.llm.packing import default_tokenizer, packed_documents
from riverbed.llm.personal_data import personal_data_report
from riverbed.llm.quality import good_documents
from riverbed.llm.repeats import repeated_passages
from riverbed.llm.sharding import shard_by_size
from riverbed.llm.target_sampling import sample_like_target
from riverbed.llm.token_counts import TOKEN_LIMIT, piece_tokenizer, token_counts
from riverbed.llm.vectors import link_vectors
from riverbed.plans.tables import load, output_dir


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(load(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeated_passages(load(spark, tables_dir, "documents"))


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return benchmark_hits(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data_report(load(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a slot for every document; shards hold nearly equal numbers of bytes."""
    return shard_by_size(load(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every embedding."""
    return link_vectors(load(spark, tables_dir, "embeddings"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenized document stands in the packed sequences."""
    return packed_documents(load(spark, tables_dir, "documents"), default_tokenizer(), with_ids=False)


def quality_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resemble good text, with their log ratios."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    return good_documents(docs.select("doc_id", "text"), labels).select("doc_id", "log_ratio")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in every document."""
    return align_tokenizers(load(spark, tables_dir, "documents"), *default_tokenizers())


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the tenth of the documents whose words are distributed most like those of the benchmark."""
    return sample_like_target(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """The size of every document in bytes and tokens; ``cache`` keeps the counts for later runs."""
    found = token_counts(load(spark, tables_dir, "documents"), piece_tokenizer(), output_dir(spark, "token-counts", cache))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
