"""Choosing documents that resemble a target text, by importance resampling.

Two generative models count hashed n-grams: one over the documents known to be good,
one over all documents, as raw text. A document's log ratio says how much likelier the first model makes
it, and the documents with the highest log ratios plus Gumbel noise are kept, which
samples without replacement in proportion to the ratios.

An n-gram only counts if its ratio is surely not one, so that what documents say
doesn't outweigh what marks them, and long texts fare like short ones.

Raw text is counted in two tables of hash buckets, whose size doesn't grow with the input.
The smaller of an n-gram's two buckets is its count, so one that shares a bucket with a
frequent n-gram is not taken for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.components import stored
from riverbed.llm.words import FOLDED, Alphabet, Words, distinct, slices
from riverbed.operators.partitioning import spread
from riverbed.session import bound_batches, ship_package

#: The models are fitted on about this many labelled documents at most, drawn by a hash of their ids.
FIT_DOCUMENTS = 30_000
#: Buckets of each of the two tables that count raw text, and how many of them travel in one row.
BUCKETS, BLOCK = 1 << 22, 1 << 10
#: Rows of counts that a task sends at a time, and counts that are packed together: about 1 MB each.
SENT, PACKED = 1 << 8, 1 << 18
#: Standard errors, and factor, by which an n-gram's ratio must differ from one to count.
SURE, FACTOR = 5.0, 2.0
#: Power to which ratios are raised before sampling; the higher, the sharper the choice.
SHARPNESS = 4.0
#: Runs of punctuation marks, which tell markup and noise from prose.
_MARKS = Alphabet(bytes(b for b in range(128) if chr(b).isalnum() or b <= 32) + bytes(range(128, 256)), lower=False)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and fingerprint of each word, pair of words and run of marks."""
    words, marks = Words(texts, FOLDED), Words(texts, _MARKS)
    at, pairs = words.phrases(2)
    owner = np.concatenate([words.owners(), words.owners()[at], marks.owners()])
    return owner, np.concatenate([words.prints, pairs, ~marks.prints])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        owner, prints, _ = distinct(*_features(part.column("text")))
        good = part.column("good").to_numpy(zero_copy_only=False)[owner]
        terms, at = np.unique(prints, return_inverse=True)
        columns = [terms.view(np.int64), np.bincount(at, good).astype(np.int64), np.bincount(at).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["print", "good", "n"])


def _places(prints: np.ndarray) -> np.ndarray:
    """Each fingerprint's bucket in the first and in the second table."""
    most = np.uint64(BUCKETS)
    return np.stack([prints % most, (prints >> np.uint64(32)) % most + most]).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per bucket, added up over the task; equal bytes of the counts stand together, which packs well."""
    counts = np.zeros(2 * BUCKETS, dtype=np.uint32)
    for part in slices(batches, "text"):
        _, prints, _ = distinct(*_features(part.column("text")))
        np.add.at(counts, _places(prints).ravel(), np.uint32(1))
    counts = counts.reshape(-1, BLOCK)
    used = np.flatnonzero(counts.any(axis=1))
    for at in np.split(used, range(SENT, len(used), SENT)):
        planes = counts[at].view(np.uint8).reshape(-1, BLOCK, 4).transpose(0, 2, 1)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([p.tobytes() for p in planes], pa.binary())], names=["block", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            planes = np.frombuffer(counts.as_buffer(), dtype=np.uint8).reshape(4, BLOCK)
            totals.setdefault(block, np.zeros(BLOCK, dtype=np.int64))[:] += np.ascontiguousarray(planes.T).view(np.uint32).ravel()
    packed = [_narrow(t).tobytes() for t in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(packed, pa.binary())], names=["block", "counts"])


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in 32 bits if they fit."""
    return counts.astype(np.uint32 if counts.max(initial=0) < 1 << 32 else np.int64, copy=False)


def _collected(blocks: DataFrame) -> np.ndarray:
    """The counts of both tables from the summed rows of their blocks."""
    counts = np.zeros((2 * BUCKETS // BLOCK, BLOCK), dtype=np.int64)
    for block, held in zip(*blocks.toArrow().columns):
        raw = held.as_buffer()
        counts[block.as_py()] = np.frombuffer(raw, dtype=np.uint32 if raw.size == 4 * BLOCK else np.int64)
    return _narrow(counts.ravel())


def _sure(good: np.ndarray, expected: np.ndarray, share: float) -> np.ndarray:
    return np.abs(good - expected) > SURE * np.sqrt(expected * (1 - share))


class RawCounts:
    """How many of all documents hold an n-gram, and which ``share`` of them is the target."""

    def __init__(self, counts: np.ndarray, share: float):
        self.counts, self.share = counts, share

    def __getstate__(self) -> tuple[list[bytes], str, float]:
        """Packed, as every executor gets a copy; in 32 bits where all counts fit."""
        counts = _narrow(self.counts)
        parts = (counts[n : n + PACKED].view(np.uint8).reshape(-1, counts.itemsize).T for n in range(0, len(counts), PACKED))
        return [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts], counts.dtype.str, self.share

    def __setstate__(self, state: tuple[list[bytes], str, float]) -> None:
        parts, kind, self.share = state
        self.counts = np.empty(2 * BUCKETS, np.dtype(kind))
        for n, part in enumerate(parts):
            room = self.counts[n * PACKED : (n + 1) * PACKED]
            planes = np.frombuffer(pa.decompress(part, room.nbytes, "zstd", asbytes=True), dtype=np.uint8)
            room.view(np.uint8).reshape(-1, room.itemsize)[:] = planes.reshape(room.itemsize, -1).T

    def frequent(self) -> RawCounts:
        """The same with only those buckets whose n-grams count if the target lacks them."""
        counts = self.counts.copy()
        for n in range(0, len(counts), PACKED):
            part = counts[n : n + PACKED]
            part[self.ratios(np.zeros(len(part)), part * self.share) == 0] = 0
        return RawCounts(counts, self.share)

    def expected(self, prints: np.ndarray) -> np.ndarray:
        """Target documents that would hold each n-gram if it were as frequent there as in raw text."""
        return self.counts[_places(prints)].min(axis=0) * self.share

    def ratios(self, good: np.ndarray, expected: np.ndarray, sure: np.ndarray | bool = False) -> np.ndarray:
        """Log ratios of n-grams in ``good`` target documents, 0 where the ratio may be one."""
        ratio = np.log((good + 0.5) / (expected + 0.5))
        return np.where((sure | _sure(good, expected, self.share)) & (np.abs(ratio) > np.log(FACTOR)), ratio, 0.0)


class RatioModel:
    """Log ratios of the n-grams that tell target text from raw text.

    With ``raw``, an n-gram that is not listed is one that the target lacks.
    """

    def __init__(self, prints: list[int], ratios: list[float], raw: RawCounts | None = None):
        order = np.argsort(np.array(prints, dtype=np.int64).view(np.uint64))
        self.prints = np.array(prints, dtype=np.int64).view(np.uint64)[order]
        self.ratios = np.array(ratios, dtype=np.float64)[order]
        self.raw = raw

    def _ratios(self, prints: np.ndarray) -> np.ndarray:
        found = np.zeros(len(prints)) if self.raw is None else self.raw.ratios(np.zeros(len(prints)), self.raw.expected(prints))
        if len(self.prints):
            at = np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)
            found = np.where(self.prints[at] == prints, self.ratios[at], found)
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        owner, prints = _features(texts)
        ratios = self._ratios(prints)
        telling = np.flatnonzero(ratios)
        owner, prints, _ = distinct(owner[telling], prints[telling])
        # Without any entry bincount returns whole numbers.
        return np.bincount(owner, self._ratios(prints), minlength=len(texts)).astype(np.float64)


def fit_ratio(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = FIT_DOCUMENTS) -> RatioModel:
    """Fit both models: ``labels`` holds the id and a boolean ``good``.

    The good ones are the target; all of ``docs``, labelled or not, are raw text. Labels
    that are null are left out. Only n-grams whose ratio is surely not one count, be it by
    all documents or by the labelled ones alone; with too few labels that is none, and all
    documents are then alike.
    """
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), "good").where("id is not null and good is not null")
    chance = F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(max(known.count(), 1)))
    known = F.broadcast(known.where(chance < most).groupBy("id").agg(F.max("good").alias("good")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    total, labelled, good = rows.join(known, "id", "left").agg(F.count(F.lit(1)), F.count("good"), F.count_if("good")).first()
    if not good:
        return RatioModel([], [])
    blocks = spread(rows.select("text")).mapInArrow(_blocks, "block long, counts binary").repartition("block")
    raw = RawCounts(_collected(blocks.mapInArrow(_summed, "block long, counts binary")), good / total)
    shared, share = docs.sparkSession.sparkContext.broadcast(raw), good / labelled

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, held, n = (batch.column(name).to_numpy() for name in ("print", "good", "n"))
            expected = shared.value.expected(prints.view(np.uint64))
            ratios = shared.value.ratios(held, expected, _sure(held, n * share, share))
            needed = (ratios != 0) | (shared.value.ratios(np.zeros(len(held)), expected) != 0)
            yield pa.RecordBatch.from_arrays([pa.array(prints[needed]), pa.array(ratios[needed])], names=["print", "ratio"])

    counted = rows.join(known, "id").select("text", "good").mapInArrow(_counts, "print long, good long, n long")
    counted = counted.groupBy("print").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    found = counted.mapInArrow(listed, "print long, ratio double").toArrow()
    shared.destroy()
    return RatioModel(found["print"].to_numpy(), found["ratio"].to_numpy(), raw.frequent())


def with_log_ratio(docs: DataFrame, model: RatioModel, text_col: str = "text", name: str = "log_ratio") -> DataFrame:
    """Add each document's log ratio; a column of the same name is replaced, a null text scores 0."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield part.append_column(name, pa.array(shared.value.score(part.column(text_col))))

    docs = docs.drop(name)
    return spread(docs).mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def _cut(keys: DataFrame, count: int) -> float:
    """The ``count``-th largest key: narrowed by approximate quantiles, then read off exactly."""
    total = keys.count()
    if count >= total:
        return float("-inf")
    while total > 50_000:
        share = 1 - count / total
        near = keys.agg(F.percentile_approx("key", [max(share - 0.001, 0.0), min(share + 0.001, 1.0)], 10_000)).first()[0]
        inner = keys.where(F.col("key").between(*near))
        above, inside = keys.where(F.col("key") > near[1]).count(), inner.count()
        if not above < count <= above + inside or inside == total:
            break
        keys, count, total = inner, count - above, inside
    return keys.orderBy(F.desc("key")).limit(count).agg(F.min("key")).first()[0]


def resample(docs: DataFrame, model: RatioModel, id_col: str = "doc_id", text_col: str = "text", keep: int | None = None, sharpness: float = SHARPNESS) -> DataFrame:
    """Keep the ``keep`` documents that Gumbel top-k sampling draws by their ratios.

    By default as many are kept as the ratios, capped at one, add up to: every
    document that looks like the target counts as one, others as a part. Returns the
    input rows that are kept, with ``log_ratio``. The noise is a hash of id and text,
    so every run draws the same rows, and rows equal in both are drawn together.
    """
    uniform = (F.pmod(F.xxhash64(id_col, text_col, F.lit("noise")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key: Column = F.col("log_ratio") * sharpness - F.log(-F.log(uniform))
    scored = with_log_ratio(docs, model, text_col)
    keys = stored(scored.select("log_ratio", key.alias("key")), "keys")
    if keep is None:
        keep = round(keys.agg(F.sum(F.least(F.lit(1.0), F.exp(F.col("log_ratio") * sharpness)))).first()[0] or 0)
    return scored.where(key >= (_cut(keys.select("key"), keep) if keep > 0 else float("inf")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that resemble those labelled as of good quality and not toxic."""
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return resample(docs, fit_ratio(docs, good))
