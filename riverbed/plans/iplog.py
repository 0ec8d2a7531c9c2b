"""IP blocklist jobs over a tables folder.

``iplog_topic`` holds landed access-log records, ``ip_blocklist`` the
blocklist table, ``log_files`` landed log files and ``events`` the event table
from which synthetic access-log lines are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import decode_utf8
from riverbed.operators import accesslog, blocklist as B
from riverbed.operators.partitioning import spread
from riverbed.operators.prefixtable import filter_landed, land_by_prefix
from riverbed.operators.traffic import network_traffic, page_traffic, request_bursts
from riverbed.plans.tables import IPLOG_INPUT, IPLOG_OUTPUT, IPLOG_TOPIC, load, load_stream, load_topic, output_dir, run_dir
from riverbed.sinks.topics import publish
from riverbed.sources.logfiles import log_lines
from riverbed.sources.deliveries import drop_copies
from riverbed.sources.topics import RECORD_ID, dedupe_records
from riverbed.streaming.records import read_blocklist_matches, start_blocklist_stream


def extract_ip_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, prefix) of every distinct log record."""
    return B.extract_ip_prefix(load(spark, tables_dir, IPLOG_TOPIC))


def filter_blocklisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records whose prefix is on the built-in list: (partition, offset, key, value)."""
    return B.filter_blocklisted(load(spark, tables_dir, IPLOG_TOPIC))


def blocklist_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records whose prefix is an entry of the blocklist table, each at most once."""
    return B.blocklist_semi_join(load(spark, tables_dir, IPLOG_TOPIC), load(spark, tables_dir, "ip_blocklist"))


def blocklist_hits_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(prefix, hits) for every distinct blocklist entry, 0 when it catches nothing."""
    return B.blocklist_hits(load(spark, tables_dir, IPLOG_TOPIC), load(spark, tables_dir, "ip_blocklist"))


def ip_filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(event_id, line): access-log lines built from events that the built-in list keeps."""
    return B.filter_event_lines(load(spark, tables_dir, "events"))


def ip_blocklist_filter_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, kafka: dict[str, str] | None = None
) -> DataFrame:
    """Filter the log topic with the built-in list and publish kept records unchanged.

    Kept records are written once as a table (the job's result, which also
    cuts the lineage) and published from it to the output topic. With ``kafka``
    options both topics are live ones.
    """
    out = output_dir(spark, "ip-blocklist-filter-job", out_dir)
    run = run_dir(out)
    B.filter_blocklisted(load_topic(spark, tables_dir, IPLOG_TOPIC, kafka)).write.parquet(f"{run}/kept")
    kept = spark.read.parquet(f"{run}/kept")
    publish(kept, f"{out}/{IPLOG_OUTPUT}", IPLOG_OUTPUT, "kafka" if kafka else "parquet", kafka)
    return kept


def ip_blocklist_filter_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter the log topic as a stream against the blocklist table loaded at start."""
    out = output_dir(spark, "ip-blocklist-filter-stream", out_dir)
    query = start_blocklist_stream(
        load_stream(spark, tables_dir, IPLOG_TOPIC),
        load(spark, tables_dir, "ip_blocklist"),
        f"{out}/{IPLOG_OUTPUT}",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    return read_blocklist_sink(spark, f"{out}/{IPLOG_OUTPUT}")


def read_blocklist_sink(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, offset, key, value) strings from a blocklist stream's output folder."""
    return read_blocklist_matches(spark, folder)


def _published_lines(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Split the log files once into a table of lines and publish them to the input topic."""
    run = run_dir(out)
    log_lines(spread(load(spark, tables_dir, "log_files"))).write.parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    publish(lines, f"{out}/{IPLOG_INPUT}", IPLOG_INPUT)
    return lines


def ingest_log_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every line of every landed log file; (path, line_no, key, value) of the lines."""
    return _published_lines(spark, tables_dir, output_dir(spark, "ingest-log-lines", out_dir))


def log_files_blocklist_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn log files into line records, publish them, and keep blocklisted lines.

    Lines are written once as a table; all lines are published to the input
    topic and lines whose prefix is on the built-in list to the output topic.
    Result: (path, line_no, value) of the kept lines.
    """
    out = output_dir(spark, "log-files-blocklist-job", out_dir)
    lines = _published_lines(spark, tables_dir, out)
    kept = B.filter_lines(lines, "value").select("path", "line_no", "value")
    publish(kept, f"{out}/{IPLOG_OUTPUT}", IPLOG_OUTPUT)
    return kept


def prefix_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the log topic ordered by prefix, and take the blocklisted records from that table.

    Later filters with other lists read the same table, and only the parts that may match.
    """
    table = f"{run_dir(output_dir(spark, 'prefix-table', out_dir))}/log"
    land_by_prefix(load(spark, tables_dir, IPLOG_TOPIC), table)
    return filter_landed(spark, table)


def access_log_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log topic as a typed table, one row per well-formed record; the written table.

    Each line is parsed once. The table is the part of ``records`` with ``well_formed``;
    the other part holds all other records, null values included, with their text in ``rejected``.
    """
    run = run_dir(output_dir(spark, "access-log-table", out_dir))
    raw = spread(load(spark, tables_dir, IPLOG_TOPIC).select(*RECORD_ID, "value"))
    lines = drop_copies(raw).withColumn("value", decode_utf8("value"))
    fits = F.coalesce(accesslog.is_well_formed(F.col("value")), F.lit(False))
    fields = accesslog.access_log_fields(F.col("value"))
    parsed = lines.select("topic", "partition", "offset", *fields, F.when(~fits, F.col("value")).alias("rejected"), fits.alias("well_formed"))
    parsed.write.partitionBy("well_formed").parquet(f"{run}/records")
    # Without any well-formed line there is no such part, so it is selected and not opened by its path.
    kept = spark.read.schema(parsed.schema).parquet(f"{run}/records").where("well_formed")
    return kept.drop("topic", "rejected", "well_formed")


def _clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids, ``timestamp`` and ``client`` of each distinct log record that has a client."""
    client = F.make_valid_utf8(F.substring_index(F.col("value").cast("string"), " ", 1))
    clients = load(spark, tables_dir, IPLOG_TOPIC).select(*RECORD_ID, "timestamp", client.alias("client"))
    return dedupe_records(clients.where("client != ''"))


def client_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(client, started, ended, requests, blocked): the visits of every client in the log topic."""
    return accesslog.client_sessions(_clients(spark, tables_dir))


def network_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per network of 8, 16 and 24 bits, so that blocking can be narrower than a first octet."""
    return network_traffic(_clients(spark, tables_dir))


def request_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's busiest 60 seconds, to find floods from addresses that no blocklist names."""
    return request_bursts(_clients(spark, tables_dir))


def page_traffic_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests, clients, errors and response sizes per page and day of the access log."""
    return page_traffic(access_log_table_job(spark, tables_dir, out_dir))


_BLOCKLIST_SQL = "('10','11','12','13','14','15','16','91','92','112','126','163','194','198','212','224')"

# Reference SQL (DuckDB dialect): lines built from events, kept when the text
# before the first space, then before the first dot, is on the built-in list.
IP_FILTER_EVENTS_SQL = f"""
WITH l AS (
  SELECT event_id,
         CAST((event_id * 31 + user_id) % 256 AS VARCHAR) || '.' || CAST(user_id % 256 AS VARCHAR)
           || '.0.' || CAST(event_id % 256 AS VARCHAR) || ' - - GET /' || event_type AS line
  FROM events)
SELECT event_id, line FROM l
WHERE split_part(split_part(line, ' ', 1), '.', 1) IN {_BLOCKLIST_SQL}
"""

# Reference SQL (DuckDB dialect): hits per distinct blocklist entry over the
# distinct log records. A BLOB cast to VARCHAR escapes every non-ASCII,
# control and backslash byte as \\xHH, which leaves a line's ASCII prefix
# intact and can never equal an entry made of other printable ASCII text.
BLOCKLIST_HITS_BY_PREFIX_SQL = """
WITH rec AS (SELECT DISTINCT "partition", "offset", value FROM iplog_topic WHERE value IS NOT NULL),
     l AS (SELECT CAST(value AS VARCHAR) AS line FROM rec),
     p AS (
       SELECT CASE WHEN regexp_matches(line, '^ +$') THEN NULL
                   WHEN regexp_matches(split_part(line, ' ', 1), '^[.]+$') THEN NULL
                   ELSE split_part(split_part(line, ' ', 1), '.', 1) END AS prefix
       FROM l),
     e AS (SELECT DISTINCT prefix FROM ip_blocklist WHERE prefix IS NOT NULL),
     h AS (SELECT prefix, count(*) AS hits FROM p WHERE prefix IS NOT NULL GROUP BY prefix)
SELECT e.prefix, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits FROM e LEFT JOIN h USING (prefix)
"""
