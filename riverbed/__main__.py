"""Run one job over a tables folder from the command line.

    python -m riverbed JOB TABLES_DIR [--out DIR] [--work DIR] [--kafka NAME=VALUE] [--show N] [--master URL]

The job's result is written as Parquet to ``--out`` (default: a fresh folder
below the session's ``spark.checkpoint.dir``) and its first rows are shown.
Jobs with sinks or a checkpoint keep them in ``--work``: with the same folder,
a stream job continues where its last run stopped.
"""

from __future__ import annotations

import argparse
import inspect

from riverbed.plans import greeting, iplog, records, telemetry, wordcount
from riverbed.session import build_session, work_dir

JOBS = {
    "tokenize_words": wordcount.tokenize_words,
    "word_count": wordcount.word_count,
    "top_words": wordcount.top_words,
    "approx_distinct_words": wordcount.approx_distinct_words,
    "approx_top_words": wordcount.approx_top_words,
    "windowed_word_count": wordcount.windowed_word_count,
    "windowed_word_count_stream": wordcount.windowed_word_count_stream,
    "late_record_report": wordcount.late_record_report,
    "feed_keywords": wordcount.feed_keywords,
    "word_count_changelog": wordcount.word_count_changelog,
    "word_count_job": wordcount.word_count_job,
    "running_word_count": wordcount.running_word_count,
    "word_count_changelog_job": wordcount.word_count_changelog_job,
    "publish_counts": wordcount.publish_counts,
    "extract_ip_prefix": iplog.extract_ip_prefix,
    "filter_blocklisted": iplog.filter_blocklisted,
    "blocklist_semi_join": iplog.blocklist_semi_join,
    "blocklist_hits_by_prefix": iplog.blocklist_hits_by_prefix,
    "ip_filter_events": iplog.ip_filter_events,
    "ip_blocklist_filter_job": iplog.ip_blocklist_filter_job,
    "ip_blocklist_filter_stream": iplog.ip_blocklist_filter_stream,
    "ingest_log_lines": iplog.ingest_log_lines,
    "log_files_blocklist_job": iplog.log_files_blocklist_job,
    "prefix_table_job": iplog.prefix_table_job,
    "access_log_table_job": iplog.access_log_table_job,
    "client_sessions_job": iplog.client_sessions_job,
    "request_bursts_job": iplog.request_bursts_job,
    "network_traffic_job": iplog.network_traffic_job,
    "page_traffic_job": iplog.page_traffic_job,
    "greet_users": greeting.greet_users,
    "greet_customers": greeting.greet_customers,
    "greeting_job": greeting.greeting_job,
    "greeting_processor_job": greeting.greeting_processor_job,
    "greeting_stream": greeting.greeting_stream,
    "foreach_record": greeting.foreach_record,
    "process_records": greeting.process_records,
    "read_packets": telemetry.read_packets,
    "decode_telemetry": telemetry.decode_telemetry,
    "packet_rejects": telemetry.packet_rejects,
    "publish_json": telemetry.publish_json,
    "archive_jsonl": telemetry.archive_jsonl,
    "fan_out": telemetry.fan_out,
    "telemetry_ingest_job": telemetry.telemetry_ingest_job,
    "decode_telemetry_stream": telemetry.decode_telemetry_stream,
    "telemetry_ingest_stream": telemetry.telemetry_ingest_stream,
    "rig_summary": telemetry.rig_summary,
    "track_heatmap_job": telemetry.track_heatmap_job,
    "rig_lap_summary": telemetry.rig_lap_summary,
    "lap_comparison_job": telemetry.lap_comparison_job,
    "rig_live_state_stream": telemetry.rig_live_state_stream,
    "read_records": records.read_records,
    "publish_records": records.publish_records,
    "dedupe_redelivered_records": records.dedupe_redelivered_records,
    "invalid_utf8_records": records.invalid_utf8_records,
    "topic_audit_job": records.topic_audit_job,
    "producer_retries": records.producer_retries,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riverbed", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", default=None, help="folder for the result table")
    parser.add_argument("--work", default=None, help="folder for the job's sinks and checkpoint")
    parser.add_argument("--kafka", action="append", metavar="NAME=VALUE", help="read and write live topics with this Kafka option")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], {}
    if args.work:
        options["out_dir"] = args.work
    if args.kafka:
        options["kafka"] = dict(option.split("=", 1) for option in args.kafka)
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {'--work' if name == 'out_dir' else '--kafka'}")

    spark = build_session(app_name=f"riverbed-{args.job}", master=args.master)
    result = job(spark, args.tables_dir, **options)
    out = args.out or work_dir(spark, f"result-{args.job}")
    result.write.mode("overwrite").parquet(out)
    print(f"result written to {out}")
    spark.read.parquet(out).show(args.show, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()
