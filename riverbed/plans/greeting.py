"""Greeting jobs over a tables folder: ``user_topic`` names and ``customer`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators.greetings import greet_names, greet_users as greet_user_records
from riverbed.operators.hooks import (
    GREETING_ARROW_SCHEMA,
    GREETING_SCHEMA,
    FolderRecorder,
    GreetingProcessor,
    foreach_record as run_foreach,
    foreach_record_stream,
    process_records as run_processor,
)
from riverbed.plans.tables import USER_TOPIC, load, load_stream, load_topic, output_dir
from riverbed.sinks.topics import read_output
from riverbed.sources.topics import unique_records
from riverbed.streaming.records import greetings_stream, start_greeting_stream

GREETING_COLUMNS = ["partition", "offset", "greeting"]


def greet_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, greeting) for every distinct user-name record."""
    return greet_user_records(load(spark, tables_dir, USER_TOPIC))


def greet_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(c_custkey, greeting) for every customer."""
    return greet_names(load(spark, tables_dir, "customer"), "c_custkey", "c_name")


def greeting_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, kafka: dict[str, str] | None = None
) -> DataFrame:
    """Greet every user-name record and hand each greeting to a per-record action.

    The action here records what it sees into a folder of its own; the result
    is the distinct recorded rows (a retried task may record a row twice). With
    ``kafka`` options the live topic is read.
    """
    out = output_dir(spark, "greeting-job", out_dir)
    recorder = FolderRecorder(f"{out}/recorded", GREETING_COLUMNS, arrow_schema=GREETING_ARROW_SCHEMA)
    run_foreach(greet_user_records(load_topic(spark, tables_dir, USER_TOPIC, kafka)), recorder)
    return read_output(spark, f"{out}/recorded", GREETING_SCHEMA).distinct()


def foreach_record(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run a recording action on every greeting, in batch and as a stream.

    The batch pass and a stream over the same topic record into a folder each.
    The result is what both recorded: all greetings, unless one pass missed some.
    """
    out = output_dir(spark, "foreach-record", out_dir)
    batch, streamed = (
        FolderRecorder(f"{out}/{name}", GREETING_COLUMNS, arrow_schema=GREETING_ARROW_SCHEMA) for name in ("batch", "stream")
    )
    run_foreach(greet_users(spark, tables_dir), batch)
    stream = greetings_stream(load_stream(spark, tables_dir, USER_TOPIC))
    foreach_record_stream(stream, streamed, f"{out}/checkpoint").awaitTermination()
    recorded = [read_output(spark, f"{out}/{name}", GREETING_SCHEMA) for name in ("batch", "stream")]
    return recorded[0].intersect(recorded[1])


def process_records(spark: SparkSession, tables_dir: str, kafka: dict[str, str] | None = None) -> DataFrame:
    """Rows forwarded by a greeting processor attached to the user-name topic, a live one with ``kafka`` options."""
    records = unique_records(load_topic(spark, tables_dir, USER_TOPIC, kafka), columns=("value",))
    return run_processor(records, GreetingProcessor, GREETING_SCHEMA)


def greeting_processor_job(spark: SparkSession, tables_dir: str, kafka: dict[str, str] | None = None) -> DataFrame:
    """The processor variant of the greeting job: one processor instance per task."""
    return process_records(spark, tables_dir, kafka)


def greeting_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Greet user names as the topic is read as a stream; the sink's rows."""
    out = output_dir(spark, "greeting-stream", out_dir)
    query = start_greeting_stream(
        load_stream(spark, tables_dir, USER_TOPIC), f"{out}/greetings", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return read_output(spark, f"{out}/greetings", GREETING_SCHEMA)


# Reference SQL (DuckDB dialect): a greeting per customer row.
GREET_CUSTOMERS_SQL = """
SELECT c_custkey, 'Hello, ' || coalesce(c_name, 'null') AS greeting FROM customer
"""
