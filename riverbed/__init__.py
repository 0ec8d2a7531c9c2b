"""riverbed: text, log and telemetry record processing on Spark.

Word counts with running totals and changelogs, IP-prefix blocklist filtering,
binary telemetry decoding and per-record hooks, each as DataFrame operators
that run unchanged on batch tables and on Structured Streaming.
"""

__version__ = "0.1.0"
