"""Log file sources: landed files to line records.

A landed file is one row of (path, modified_at, content bytes), which is what
Spark's ``binaryFile`` source yields for a folder of logs. Splitting into
lines is a built-in ``split`` plus ``posexplode``, so most files are processed
in the task that read them, with no shuffle. A large file is cut into ranges of
bytes, which many tasks split at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.text import decode_utf8
from riverbed.session import ensure_checkpoint_dir

# LF, CRLF and a lone CR each end one line; CRLF is tried first so it is one break.
LINE_BREAK = r"\r\n|\r|\n"
#: A file of more bytes is cut into ranges of this size.
RANGE_BYTES = 16 << 20


def read_log_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """(path, modified_at, content) for every file below ``folder``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modified_at"), "content"
    )


def log_lines(
    files: DataFrame, path_col: str = "path", content_col: str = "content", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """(path, line_no, key, value): one keyless record per line of every file.

    Bytes decode as UTF-8 with U+FFFD for ill-formed sequences (line breaks
    are ASCII, so decoding never merges or splits lines). Blank lines stay as
    empty strings and a leading U+FEFF stays in the first line. The piece
    after the last break is a line only when non-empty, so an empty file and
    a null file give no rows. ``line_no`` is 1-based within its file.

    Files of more than ``range_bytes`` are split by many tasks, with the same result;
    their ranges are written to the checkpoint folder when this is called. Files of a
    stream are split whole.
    """
    named = files.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    if files.isStreaming:
        return _lines_in_place(named)
    large = F.coalesce(F.octet_length("content") > range_bytes, F.lit(False))
    return _lines_in_place(named.where(~large)).unionByName(_lines_by_range(named.where(large), range_bytes))


def _line_records(line_no: Column) -> list[Column]:
    return [F.col("path"), line_no.cast("int").alias("line_no"), F.lit(None).cast("string").alias("key"), F.col("value")]


def _lines_in_place(files: DataFrame) -> DataFrame:
    pieces = F.split(decode_utf8("content"), LINE_BREAK, -1)
    last_is_empty = F.element_at(pieces, -1) == F.lit("")
    lines = F.when(last_is_empty, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select("path", F.posexplode(lines).alias("pos", "value")).select(*_line_records(F.col("pos") + 1))


def _ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """(file, path, start, text, breaks): each range of a file with every line break as LF, and their number."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("content") - 1, F.lit(range_bytes))).alias("start")
    cut = files.withColumn("file", F.monotonically_increasing_id()).select("file", "path", "content", at)
    # A CRLF that a border cuts in two belongs to the range of its CR.
    halved = (F.col("start") > 0) & (F.substring("content", F.col("start"), F.lit(2)) == F.lit(b"\r\n"))
    skip = F.when(halved, 1).otherwise(0)
    part = F.substring("content", F.col("start") + 1 + skip, F.lit(range_bytes) - skip)
    ranges = cut.select("file", "path", "start", part.cast("string").alias("text"))
    ranges = ranges.repartition("file", "start")
    text = F.replace(F.replace("text", F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    ranges = ranges.withColumn("text", text)
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return ranges.withColumn("breaks", breaks.cast("long"))


def _lines_by_range(files: DataFrame, range_bytes: int) -> DataFrame:
    """Lines of large files: the breaks before a range give its line numbers.

    Lines within a range are split there. The text before its first break and after its last
    one are parts of lines, which are put together by line number and only then decoded.
    """
    ensure_checkpoint_dir(files.sparkSession)
    ranges = _ranges(files, range_bytes).checkpoint()
    whole = Window.partitionBy("file")
    earlier = whole.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("breaks").over(earlier), F.lit(0)).alias("before")
    places = ranges.select("file", "start", before, (F.sum("breaks").over(whole) + 1).alias("last"))
    head, tail = F.substring_index("text", "\n", 1), F.substring_index("text", "\n", -1)
    placed = ranges.join(places, ["file", "start"]).withColumns({"head": head, "tail": tail})

    length = F.octet_length("text") - F.octet_length("head") - F.octet_length("tail") - 2
    inner = F.substring(F.col("text").cast("binary"), F.octet_length("head") + 2, length)
    inner = placed.where("breaks > 1").select("path", "before", F.posexplode(F.split(decode_utf8(inner), "\n", -1)).alias("pos", "value"))

    first = F.struct((F.col("before") + 1).alias("line_no"), F.col("head").alias("text"))
    final = F.struct((F.col("before") + F.col("breaks") + 1).alias("line_no"), F.col("tail").alias("text"))
    ends = F.explode(F.when(F.col("breaks") > 0, F.array(first, final)).otherwise(F.array(first))).alias("end")
    ends = placed.select("file", "path", "last", "start", ends).groupBy("file", "path", "last", "end.line_no")
    parts = F.sort_array(F.collect_list(F.struct("start", "end.text")))
    joined = ends.agg(decode_utf8(F.array_join(F.transform(parts, lambda part: part["text"]), "")).alias("value"))
    joined = joined.where("line_no < last or value != ''")
    return inner.select(*_line_records(F.col("before") + F.col("pos") + 2)).unionByName(joined.select(*_line_records(F.col("line_no"))))
