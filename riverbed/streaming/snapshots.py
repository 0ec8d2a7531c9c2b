"""Reading the current values of a stream's keys without going through all their history.

Every so many micro-batches the latest values are written as a snapshot, so a reader opens
that and the batches since. Word counts can also be read from the state of their stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.encoding import bytes_to_long
from riverbed.sinks.topics import read_output, write_batch_dir

# Columns of the batch folders written by the word-count streams.
COUNT_UPDATES_SCHEMA = "key binary, value binary, topic string, word string, count bigint, batch_id bigint"
SNAPSHOT_SCHEMA = "key binary, value binary, batch_id bigint"
#: Micro-batches from one snapshot to the next.
SNAPSHOT_EVERY = 100


def _parts(folder: str) -> tuple[str, str]:
    """Where the snapshots of a sink folder stand, and the list of those that are complete."""
    return f"{folder}-snapshots", f"{folder}-snapshots-ready"


def latest_updates(
    spark: SparkSession, folder: str, up_to: int | None = None, schema: str = SNAPSHOT_SCHEMA
) -> DataFrame:
    """(key, value): the last update per key, from the newest snapshot and the batches after it."""
    snapshots, ready = _parts(folder)
    updates = read_output(spark, folder, schema).select("key", "value", "batch_id")
    done = read_output(spark, ready, "ready bigint")
    if up_to is not None:
        updates, done = updates.where(F.col("batch_id") <= up_to), done.where(F.col("ready") < up_to)
    newest = done.agg(F.max("ready")).first()[0]
    if newest is not None:
        held = read_output(spark, snapshots, schema).where(F.col("batch_id") == newest)
        updates = updates.where(F.col("batch_id") > newest).unionByName(held)
    return updates.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def write_snapshot(spark: SparkSession, folder: str, batch_id: int, schema: str = SNAPSHOT_SCHEMA) -> None:
    """Merge the newest snapshot and the batches up to ``batch_id`` into a new snapshot.

    It is listed once it is whole, so that readers never see a part of it. Earlier
    batches and snapshots stay as they are.
    """
    snapshots, ready = _parts(folder)
    write_batch_dir(latest_updates(spark, folder, batch_id, schema), snapshots, batch_id)
    spark.range(batch_id, batch_id + 1, 1, 1).toDF("ready").write.mode("append").parquet(ready)


def read_latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count, value): the last emitted count per word of a running word count's sink folder."""
    return latest_updates(spark, folder).select(
        F.col("key").cast("string").alias("word"), bytes_to_long("value").alias("count"), "value"
    )


def counts_in_checkpoint(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """(word, count) as the state of a running word count holds them, by default after its last batch.

    Needs no sink. Spark keeps the state of the latest batches, 100 by default.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.where("operatorName = 'stateStoreSave'").agg(F.max("operatorId")).first()[0]
    reader = spark.read.format("statestore").option("operatorId", number)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint).select("key.word", "value.count")
