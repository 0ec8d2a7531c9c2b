"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it
kept. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import stored
from riverbed.llm.decontaminate import drop_contaminated
from riverbed.llm.near_duplicates import drop_near_duplicates
from riverbed.llm.packing import default_tokenizer, packed_documents
from riverbed.llm.personal_data import redact
from riverbed.llm.quality import good_documents
from riverbed.plans.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that don't resemble those labelled as good."""
    return good_documents(docs, load(spark, tables_dir, "labels")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return drop_contaminated(docs, load(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put placeholders where personal data stood; ``n_chars`` follows the text."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; ``ids`` holds the tokens of each piece."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("benchmark", drop_benchmark_text),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
