"""Drawing the documents whose words are distributed like those of a target text.

Both collections are counted in a fixed number of hash buckets. A feature's gain is the
log ratio of its bucket's shares, a document's weight is the sum of its gains, and the
highest weights plus Gumbel noise are drawn, which samples without replacement. All gains
and scores are whole thousandths, so every run and every machine draws the same documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import stored
from riverbed.llm.words import slices
from riverbed.operators.partitioning import spread
from riverbed.session import ship_package

BUCKETS = 10_000
SCALE = 1000
#: A bracket of at most this many rows is sorted.
SORTED_ROWS = 100_000
#: Share of the rows on either side of the estimated cutoff in the first bracket.
MARGIN = 0.001
#: In UTF-8: ASCII letters and digits, and all other characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _buckets(text: str | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words, and the number of words."""
    words = _WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z only
    runs = list(words)
    for size in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[n:] for n in range(size))))
    return np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets, len(words)


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                counts += np.bincount(_buckets(text, longest, buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], names=["bucket", "n"])

    rows = spread(texts.select(F.col(text_col).alias("text")))
    found = rows.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares in thousandths, rounded down."""
    s_all, t_all = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    ratios = [(t + 1) * s_all / ((s + 1) * t_all) for s, t in zip(raw.tolist(), target.tolist())]
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def scored(docs: DataFrame, gain: np.ndarray, seed: int, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features``, ``weight`` and ``score``, which is the weight plus noise.

    The noise depends on seed and id only. A null text has no features, a null id counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    names = ["id", "n_words", "n_features", "weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for part in slices(batches, "text"):
            found = []
            for text in part.column("text").to_pylist():
                at, words = _buckets(text, longest, len(gain))
                found.append((words, len(at), int(gain[at].sum())))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c) for c in columns)], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    rows = rows.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-F.log(-F.log(chance)) * float(SCALE))
    return rows.withColumn("score", F.col("weight") + noise).withColumnRenamed("id", id_col)


def cutoff(scores: DataFrame, count: int) -> int:
    """The ``count``-th largest ``score``, a whole number.

    A quantile sketch proposes a bracket around it. Counting the rows above and inside
    tells whether the bracket holds the cutoff; if not, it is widened. A bracket with too
    many rows to sort is bracketed again, unless all its scores are equal.
    """
    total, above = scores.count(), 0
    inside = scores
    while total > SORTED_ROWS:
        share, margin = 1 - (count - above) / total, MARGIN
        while True:
            ends = [max(share - margin, 0.0), min(share + margin, 1.0)]
            low, high = inside.agg(F.percentile_approx("score", ends, round(10 / MARGIN))).first()[0]
            over, within = inside.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
            if above + over < count <= above + over + within:
                break
            margin *= 4
        if low == high:
            return low
        if within == total:
            break
        inside, above, total = inside.where(F.col("score").between(low, high)), above + over, within
    sizes = inside.groupBy("score").count().orderBy(F.desc("score")).toArrow()
    reached = above + np.cumsum(sizes["count"].to_numpy())
    return sizes["score"][int(np.searchsorted(reached, count))].as_py()


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Number all rows from 1 in the given order as ``rank``, without bringing them into one task."""
    placed = stored(rows.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("__at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    first = placed.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(sizes, before)], "__part long, __before long")
    placed = placed.withColumn("__part", part).join(F.broadcast(first), "__part")
    number = F.col("__before") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("rank", number).drop("__at", "__part", "__before")


def sample_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like ``target``.

    Features are all runs of 1 to ``longest`` words of ASCII letters and digits and other
    characters, A-Z read as a-z. Both models count every text, and each row of ``docs`` is
    in the result, with ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the highest
    score, equal scores by id, null if not drawn. Other columns are left out. ``target``
    needs ``text_col`` only; without any text in it, all weights follow the raw counts.
    """
    gain = gains(*(bucket_counts(t, text_col, longest, buckets) for t in (docs, target)))
    rows = stored(scored(docs, gain, seed, id_col, text_col, longest), "scores")
    eligible = F.col("n_words") >= least_words
    count = percent * rows.where(eligible).count() // 100
    columns = [id_col, "n_features", "weight", "score"]
    if not count:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = eligible & (F.col("score") >= cutoff(rows.where(eligible).select("score"), count))
    first = ranked(rows.where(drawn).select(*columns), F.desc("score"), F.asc(id_col))
    first = first.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return first.unionByName(rows.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
