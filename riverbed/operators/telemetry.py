"""Telemetry operators: decode packets, quarantine rejects, render JSON.

Length checks and the cut to 323 bytes are built-in expressions; only the
fixed-layout decode runs in Python, as Arrow batches through ``mapInArrow``
(no row-at-a-time serialization). Every step is narrow: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.jsonrows import json_object
from riverbed.session import ship_package
from riverbed.functions.telemetry import (
    FIELD_NAMES,
    FLOAT_FIELDS,
    PACKET_MIN_BYTES,
    decode_packet_batch,
    telemetry_schema,
)


def _decoder(keep: Sequence[str], packet_col: str, names: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(name) for name in keep]
            fields = decode_packet_batch(batch.column(packet_col), names)
            yield pa.RecordBatch.from_arrays(kept + fields, names=[*keep, *names])

    return run


def accepted(df: DataFrame, packet_col: str = "packet") -> DataFrame:
    """Rows whose packet is long enough to decode."""
    return df.where(F.length(packet_col) >= PACKET_MIN_BYTES)


def decode_packets(
    df: DataFrame,
    packet_col: str = "packet",
    keep: Sequence[str] = ("partition", "offset"),
    fields: Sequence[str] = FIELD_NAMES,
) -> DataFrame:
    """Decode every packet of at least 323 bytes into typed fields, all 49 by default.

    Output: the ``keep`` columns, then ``fields``; only those are decoded. Shorter,
    empty and null packets are left out (see :func:`packet_rejects`); bytes
    past 322 are cut before decoding, so longer packets decode the same way.
    Floats widen exactly to double and NaN stays NaN.
    """
    cut = accepted(df, packet_col).select(
        *keep, F.substring(F.col(packet_col), 1, PACKET_MIN_BYTES).alias("__packet")
    )
    keep_fields = [df.schema[name] for name in keep]
    schema = T.StructType(keep_fields + telemetry_schema(fields).fields)
    ship_package(df.sparkSession)
    return cut.mapInArrow(_decoder(list(keep), "__packet", list(fields)), schema)


def packet_rejects(df: DataFrame, packet_col: str = "packet", keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Packets that cannot be decoded: ``keep`` columns, length and reason.

    Reason is 'null' for a null packet (length null) and 'short' for fewer
    than 323 bytes, empty included. Together with :func:`decode_packets`
    every input row appears exactly once.
    """
    length = F.length(packet_col)
    return df.where(F.col(packet_col).isNull() | (length < PACKET_MIN_BYTES)).select(
        *keep,
        length.cast("int").alias("length"),
        F.when(F.col(packet_col).isNull(), F.lit("null")).otherwise(F.lit("short")).alias("reason"),
    )


def telemetry_json(decoded: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """(keep..., json): each decoded row as one JSON object of the 49 fields in order.

    NaN and infinities are written as null and no field is omitted.
    """
    return decoded.select(*keep, json_object(FIELD_NAMES, FLOAT_FIELDS).alias("json"))


#: The fields that :func:`rig_report` reads.
RIG_FIELDS = ("gameOn", "speed", "travel", "bestLap", "lapNumber")


def finite(col: str):
    c = F.col(col)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def rig_report(decoded: DataFrame, rig_col: str = "rig") -> DataFrame:
    """Per rig: packet counts, laps, best lap, speeds and distance from decoded packets.

    Columns: rig, packets, race_on_packets (gameOn = 1), laps (distinct lap
    numbers while racing), best_lap (smallest positive best-lap time), top_speed
    (largest speed), mean_race_speed (mean speed while racing) and distance
    (largest distance travelled). NaN and infinite readings are ignored. All
    aggregates combine map-side, so a rig sending a large share of the
    packets is reduced inside each task before the shuffle on the rig.
    """
    racing = F.col("gameOn") == F.lit(1)
    speed_ok = finite("speed")
    return decoded.groupBy(F.col(rig_col).alias("rig")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(racing).alias("race_on_packets"),
        F.count_distinct(F.when(racing, F.col("lapNumber"))).alias("laps"),
        F.min(F.when(finite("bestLap") & (F.col("bestLap") > 0), F.col("bestLap"))).alias("best_lap"),
        F.max(F.when(speed_ok, F.col("speed"))).alias("top_speed"),
        F.avg(F.when(racing & speed_ok, F.col("speed"))).alias("mean_race_speed"),
        F.max(F.when(finite("travel"), F.col("travel"))).alias("distance"),
    )


def json_messages(rendered: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """(keep..., key, value): keyless topic messages carrying the UTF-8 JSON text."""
    return rendered.select(
        *keep, F.lit(None).cast("binary").alias("key"), F.col("json").cast("binary").alias("value")
    )
