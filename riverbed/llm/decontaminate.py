"""Benchmark decontamination with a distributed positional inverted index.

The index is a table of segments. A segment holds the postings of a few
megabytes of text: for each term its positions, in term order. Searching reads
each segment once: every benchmark window starts from its rarest term in that
segment, and the offset-adjusted postings of its other terms are intersected,
rarest first, so common words are only looked up where rare ones agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.words import LETTERS, Words, slices
from riverbed.operators.partitioning import spread
from riverbed.session import ship_package, work_dir

PHRASE_WORDS = 10
NEAR_WORDS = 20
SEGMENT_BYTES = 2 << 20
#: Benchmark words that one pass over the index looks for; a larger benchmark takes more passes.
PASS_WORDS = 1_000_000

_FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("item", T.StringType()),
            T.StructField("word", T.IntegerType()),
            T.StructField("length", T.IntegerType()),
            T.StructField("exact", T.BooleanType()),
        ]
    )
)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """Store the positional index of all texts and return it as a table of segments.

    Words are runs of ASCII letters, digits and non-ASCII characters with A-Z
    lower-cased. A null text has no words; every row is a text of its own, also
    where ids are null or repeat. ``path`` defaults to a new folder below the
    session's shared checkpoint folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = path or work_dir(spark, "postings")
    schema = T.StructType(
        [
            T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)),
            T.StructField("bounds", T.BinaryType()),
            T.StructField("terms", T.BinaryType()),
            T.StructField("heads", T.BinaryType()),
            T.StructField("positions", T.BinaryType()),
        ]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SEGMENT_BYTES):
            words = Words(part.column("text"), LETTERS)
            order = np.argsort(words.prints, kind="stable").astype(np.int32)
            terms, heads = np.unique(words.prints[order], return_index=True)
            arrays = (words.bounds.astype(np.int32), terms, heads.astype(np.int32), order)
            ids = part.column("id")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
                + [pa.array([x.tobytes()], pa.binary()) for x in arrays],
                names=["ids", "bounds", "terms", "heads", "positions"],
            )

    rows = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    rows.mapInArrow(segments, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


class _Windows:
    """Windows of benchmark items: the terms of each and the item it comes from."""

    def __init__(self, items: list[str], prints: list[np.ndarray], size: int):
        self.items = items
        grouped: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, words in enumerate(prints):
            width = min(size, len(words))
            for at in range(len(words) - width + 1 if width else 0):
                grouped.setdefault(width, []).append((words[at : at + width], item))
        self.groups = [(width, np.stack([t for t, _ in rows]), np.array([i for _, i in rows])) for width, rows in grouped.items()]


def _passes(items: DataFrame, id_col: str, text_col: str, size: int, most: int) -> Iterator[_Windows]:
    """The benchmark in parts of about ``most`` words, so that memory stays bounded for any benchmark."""
    names, prints, held = [], [], 0
    for row in items.select(F.col(id_col).cast("string").alias("i"), F.col(text_col).alias("t")).toLocalIterator():
        words = Words(pa.array([row.t], pa.string()), LETTERS).prints
        names.append(row.i or "")
        prints.append(words)
        held += len(words)
        if held >= most:
            yield _Windows(names, prints, size)
            names, prints, held = [], [], 0
    if names:
        yield _Windows(names, prints, size)


class _Segment:
    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.positions = np.frombuffer(row["positions"], np.int32)
        self.heads = np.append(np.frombuffer(row["heads"], np.int32), len(self.positions)).astype(np.int64)
        self.bounds = np.frombuffer(row["bounds"], np.int32)
        rank = np.repeat(np.arange(len(self.terms), dtype=np.int64), np.diff(self.heads))
        self.keys = (rank << 32) | self.positions

    def find(self, terms: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window number, first word and exactness of each match of equally long windows.

        A match is exact where all terms stand in order; it is a proximity match
        where every term occurs within ``near`` words of the rarest one.
        """
        nothing = np.zeros(0, np.int64)
        if not len(self.terms):
            return nothing, nothing, nothing.astype(bool)
        ranks = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        whole = np.flatnonzero((self.terms[ranks] == terms).all(axis=1))
        ranks = ranks[whole]
        counts = np.diff(self.heads)[ranks]
        order = np.argsort(counts, axis=1, kind="stable")
        rarest = np.take_along_axis(ranks, order[:, :1], 1)[:, 0]
        hits = np.diff(self.heads)[rarest]
        window = np.repeat(np.arange(len(whole)), hits)
        place = self.positions[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(self.heads[rarest], hits)].astype(np.int64)
        begin = place - order[window, 0]
        owner = np.searchsorted(self.bounds, place, side="right") - 1
        low, high = self.bounds[owner].astype(np.int64), self.bounds[owner + 1].astype(np.int64)
        exact = (begin >= low) & (begin + terms.shape[1] <= high)
        close = np.ones(len(window), dtype=bool)
        for step in range(1, terms.shape[1]):
            live = np.flatnonzero(exact | close)
            offset = order[window[live], step]
            base = ranks[window[live], offset].astype(np.int64) << 32
            exact[live] &= self._has(base + begin[live] + offset)
            first = np.searchsorted(self.keys, base + np.maximum(place[live] - near, low[live]))
            last = base + np.minimum(place[live] + near, high[live] - 1)
            close[live] &= (first < len(self.keys)) & (self.keys[np.minimum(first, len(self.keys) - 1)] <= last)
        found = np.flatnonzero(exact | close)
        return whole[window[found]], np.where(exact, begin, place)[found], exact[found]

    def _has(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys


def _matcher(windows, near: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(windows.value.items, dtype=object)
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1)
                segment = _Segment({k: row.column(k)[0].as_py() for k in ("terms", "heads", "positions", "bounds")})
                found = list(row.column("found")[0].as_py() or [])
                for width, terms, owner in windows.value.groups:
                    which, begin, exact = segment.find(terms, near)
                    found += [
                        {"item": i, "word": w, "length": width, "exact": e}
                        for i, w, e in zip(names[owner[which]], begin.tolist(), exact.tolist())
                    ]
                kept = [row.column(k) for k in row.schema.names if k != "found"]
                kind = row.schema.field("found").type
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array([found], kind)], names=[*(k for k in row.schema.names if k != "found"), "found"]
                )

    return run


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number in range(batch.num_rows):
            ids = batch.column("ids").slice(number, 1).flatten()
            bounds = np.frombuffer(batch.column("bounds")[number].as_py(), np.int32).astype(np.int64)
            found = batch.column("found")[number].as_py() or []
            cover = np.zeros(int(bounds[-1]) + 1, dtype=np.int64)
            items: list[set[str]] = [set() for _ in ids]
            near: list[set[str]] = [set() for _ in ids]
            owner = np.searchsorted(bounds, [x["word"] for x in found], side="right") - 1
            for hit, text in zip(found, owner):
                if hit["exact"]:
                    cover[hit["word"]] += 1
                    cover[hit["word"] + hit["length"]] -= 1
                    items[text].add(hit["item"])
                else:
                    near[text].add(hit["item"])
            hit_words = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(hit_words[bounds])),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    pa.array([sorted(x - y) for x, y in zip(near, items)], pa.list_(pa.string())),
                ],
                names=["id", "n_words", "n_hit", "items", "near_items"],
            )


def find_benchmark_text(
    index: DataFrame,
    benchmark: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    phrase_words: int = PHRASE_WORDS,
    near_words: int = NEAR_WORDS,
    pass_words: int = PASS_WORDS,
) -> DataFrame:
    """Look up every benchmark window in an index made by :func:`build_index`.

    A window is ``phrase_words`` consecutive words of one item; an item with
    fewer words, but at least one, is a single window. Returns one row per
    indexed text: ``id``, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``items`` (sorted ids, as strings, of items with such windows; a
    null id reads as '') and ``near_items`` (items of which all words of a window
    occur close together, but not as a phrase). An empty benchmark finds nothing.
    """
    spark = index.sparkSession
    ship_package(spark)
    parts = [spark.sparkContext.broadcast(windows) for windows in _passes(benchmark, id_col, text_col, phrase_words, pass_words)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All passes in one Python worker; a step of its own for each would keep as many workers in memory."""
        for windows in parts:
            batches = _matcher(windows, near_words)(batches)
        return _summaries(batches)

    schema = T.StructType(
        [
            T.StructField("id", index.schema["ids"].dataType.elementType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("near_items", T.ArrayType(T.StringType())),
        ]
    )
    return index.withColumn("found", F.lit(None).cast(_FOUND)).mapInArrow(run, schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, how many belong to benchmark phrases, and of which items."""
    hits = find_benchmark_text(build_index(docs), benchmark)
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents in which no benchmark phrase occurs, and rows without an id."""
    hits = benchmark_hits(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(hits, "doc_id", "left_anti").select(*docs.columns)
