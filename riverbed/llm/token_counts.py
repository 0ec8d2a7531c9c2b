"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet folder that grows with each run. It holds a count for the digest
of a text and the digest of the tokenizer that counted it; a new version of the tokenizer
thus starts with no counts. Texts that a tokenizer cannot tell apart have one digest.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import stored
from riverbed.llm.lookup import look_up
from riverbed.llm.words import slices
from riverbed.operators.partitioning import spread
from riverbed.session import ship_package
from riverbed.sinks.topics import read_output

#: Tokens that a document may have before it counts as too long.
TOKEN_LIMIT = 4096
#: Pieces of such tokenizers hold this character for a space.
PIECE_SPACE = "▁"
CACHE_SCHEMA = "digest binary, n_tokens bigint, version string"


def piece_tokenizer() -> str:
    """The piece tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _load(name: str, definition: bytes):
    """A tokenizer of ``sentencepiece`` for .model files, else of ``tokenizers``."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=definition)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _counter(name: str, definition: bytes) -> Callable[[list[str]], list[int]]:
    tokenizer = _load(name, definition)
    if name.endswith(".model"):
        return lambda texts: [len(ids) for ids in tokenizer.encode(texts, num_threads=1)]
    return lambda texts: [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def _normalised(text: Column, name: str, definition: bytes) -> Column:
    """What the tokenizer reads: a null text is empty, and a space may equal the mark for it."""
    text = F.coalesce(text, F.lit(""))
    if name.endswith(".model"):
        tokenizer = _load(name, definition)
        if tokenizer.normalize("  a  b  ") == tokenizer.normalize("  a  b  ".replace(" ", PIECE_SPACE)):
            return F.translate(text, PIECE_SPACE, " ")
    return text


def token_counts(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text, without begin, end or added special tokens.

    ``tokenizer`` is the path of a definition file, read by the Spark driver; ``cache`` is a
    folder that all executors reach. Returns ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``,
    one row per row of ``docs``, whatever their ids; other columns are left out. A null text
    is empty. Counts that the cache lacks are computed once per different text and appended
    before this function returns. Runs that share a cache may append a count twice, which
    does no harm.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as file:
        definition = file.read()
    name, version = os.path.basename(tokenizer), hashlib.sha256(definition).hexdigest()
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(name, shared.value)
        for part in slices(batches, "text"):
            counts = pa.array(count(part.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("digest"), counts], names=["digest", "n_tokens"])

    def known() -> DataFrame:
        held = read_output(spark, cache, CACHE_SCHEMA).where(F.col("version") == version)
        return held.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.col(text_col)
    digest = F.unhex(F.sha2(_normalised(text, name, definition), 256)).alias("digest")
    rows = spread(docs.select(F.col(id_col), text))
    keys = stored(rows.select(id_col, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), digest), "digests")
    texts = rows.select(digest, F.coalesce(text, F.lit("")).alias("text")).dropDuplicates(["digest"])
    missing = texts.join(known(), "digest", "left_anti").mapInArrow(encode, "digest binary, n_tokens bigint")
    missing.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(cache)
    return look_up(keys, known(), "digest").select(id_col, "n_bytes", "n_tokens")
