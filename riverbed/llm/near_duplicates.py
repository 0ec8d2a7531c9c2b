"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification.

A signature holds, for each of its registers, the shingle whose random arrival came
first. Shingles arrive as Poisson processes whose rates are their weights, so two
registers agree with the probability Jaccard similarity of the weights; a document's
arrivals end as soon as none can win a register any more. Here every distinct shingle
weighs the same, however often a text repeats it. That makes the similarity the Jaccard
similarity of the sets, by which documents are linked.

Documents that share a band of registers fall into one candidate group, through one
row per document and band and never through pairs. Within a group the five-word
shingles themselves decide. In a large group every text first meets one block of
texts, which joins most near copies in work that grows with the group; after that only
texts of different classes that share a band are compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import class_ids, components, stored
from riverbed.llm.words import PLAIN, Words, distinct, mix, phrase_prints, slices
from riverbed.operators.partitioning import spread
from riverbed.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 40 bands of 6 registers miss a pair of similarity 0.8 once in 190,000 times.
BANDS, BAND_ROWS = 40, 6
BLOCK_TEXTS = 400
#: Text that is signed at a time: drawing arrivals takes several hundred bytes for each byte of text.
SIGNED_BYTES = 1 << 17


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, fingerprint and count of each distinct shingle; a text of fewer words is one shingle."""
    at, prints = words.phrases(size)
    owner = np.searchsorted(words.bounds, at, side="right") - 1
    lengths = np.diff(words.bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    whole = [phrase_prints(words.prints[words.bounds[i] : words.bounds[i + 1]], int(lengths[i])) for i in short]
    owner, prints = np.concatenate([owner, short]), np.concatenate([prints, *whole])
    return distinct(owner, prints)


def signatures(owner: np.ndarray, prints: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text; a text without shingles has zeros only."""
    best = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, dtype=np.uint64)
    limit = np.full(texts, np.inf)
    time, live, turn = np.zeros(len(prints)), np.arange(len(prints)), 0
    while len(live):
        ahead = 1 if turn < 4 else 32
        draws = mix(prints[live, None] ^ mix(np.arange(turn, turn + ahead, dtype=np.uint64)))
        gaps = -np.log(((draws >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53)
        arrivals = time[live, None] + np.cumsum(gaps, axis=1) / weights[live, None]
        time[live] = arrivals[:, -1]
        slots = owner[live, None] * registers + (mix(draws) % np.uint64(registers)).astype(np.int64)
        early = arrivals < limit[owner[live], None]
        arrivals, slots = arrivals[early], slots[early]
        np.minimum.at(best, slots, arrivals)
        won = best[slots] == arrivals
        winner[slots[won]] = np.broadcast_to(prints[live, None], early.shape)[early][won]
        active = np.unique(owner[live])
        limit[active] = best.reshape(texts, registers)[active].max(axis=1)
        live = live[time[live] < limit[owner[live]]]
        turn += ahead
    return winner.reshape(texts, registers)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SIGNED_BYTES):
        owner, prints, _ = shingles(Words(part.column("text"), PLAIN))
        signed = signatures(owner, prints, np.ones(len(prints)), part.num_rows, BANDS * BAND_ROWS)
        rows = signed.reshape(-1, BANDS, BAND_ROWS)
        band = np.zeros(rows.shape[:2], dtype=np.uint64) + mix(np.arange(BANDS, dtype=np.uint64))
        for k in range(BAND_ROWS):
            band = mix(band ^ rows[:, :, k])
        some = np.bincount(owner, minlength=part.num_rows) > 0
        values = pa.array(band[some].ravel().view(np.int64))
        offsets = np.concatenate([[0], np.cumsum(some) * BANDS]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([part.column("copy"), pa.ListArray.from_arrays(pa.array(offsets), values)], names=["copy", "bands"])


def similar_pairs(words: Words, least: float) -> np.ndarray:
    """Which texts have Jaccard similarity of at least ``least``, as a square of booleans."""
    owner, prints, _ = shingles(words)
    texts = len(words.bounds) - 1
    sizes = np.bincount(owner, minlength=texts)
    _, term, counts = np.unique(prints, return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    shared = counts[term] > 1
    owner, term = owner[shared], number[term[shared]]
    order = np.argsort(term, kind="stable")
    owner, term = owner[order], term[order]
    common = np.zeros((texts, texts), dtype=np.float32)
    for begin in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        low, high = np.searchsorted(term, (begin, begin + 4096))
        table = np.zeros((texts, 4096), dtype=np.float32)
        table[owner[low:high], term[low:high] - begin] = 1
        common += table @ table.T
    return (common > 0) & (common >= least * (sizes[:, None] + sizes[None, :] - common) - 1e-4)


def _clusters(linked: np.ndarray) -> np.ndarray:
    """For each text the first one that it reaches over links."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _verified(least: float):
    def run(table: pa.Table) -> pa.Table:
        copy = table.column("copy").to_numpy()
        label = _clusters(similar_pairs(Words(table.column("text"), PLAIN), least))
        moved = label != np.arange(len(label))
        return pa.table({"a": copy[moved], "b": copy[label[moved]]})

    return run


def _links(texts: DataFrame, tasks: DataFrame, least: float) -> DataFrame:
    """Links that connect the similar texts of each task; ``tasks`` has ``copy`` and ``task``."""
    return stored(texts.dropDuplicates(["copy"]).join(tasks, "copy").groupBy("task").applyInArrow(_verified(least), "a long, b long"), "links")


def _across(rows: DataFrame, block_texts: int) -> DataFrame:
    """Tasks in which all texts of different classes meet that share a band.

    ``rows`` has ``band``, ``copy`` and ``class``. A large class of a band is cut into
    blocks that never meet each other; small classes are pooled, each whole in one pool.
    """
    mixed = rows.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rows = stored(rows.join(mixed.select("band"), "band"), "mixed")
    classes = rows.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n")).withColumn("large", F.col("n") >= block_texts)
    pools = classes.where("not large").groupBy("band").agg(F.ceil(F.sum("n") / block_texts).alias("pools"))
    part = F.struct("large", F.when(F.col("large"), F.col("class")).otherwise(F.pmod("class", "pools")).alias("name"))
    blocks = F.when(F.col("large"), F.ceil(F.col("n") / block_texts)).otherwise(1).cast("int")
    classes = classes.join(pools, "band", "left").select("band", "class", part.alias("part"), blocks.alias("blocks"))

    parts = classes.select("band", "part", "blocks").distinct()
    met = parts.join(parts.select("band", F.col("part").alias("other"), F.col("blocks").alias("other_blocks")), "band")
    met = met.where("part < other or (part = other and not part.large)")
    met = met.select("band", "part", "other", "other_blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    met = met.select("band", "part", "block", "other", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("other_block"))
    task = F.xxhash64("band", "part", "block", "other", "other_block").alias("task")
    sides = F.array_distinct(F.array(F.struct("part", "block"), F.struct(F.col("other").alias("part"), F.col("other_block").alias("block"))))
    met = met.select("band", task, F.explode(sides).alias("side")).select("band", "task", "side.*")
    block = F.pmod(F.xxhash64("copy", F.lit(2)), "blocks").cast("int")
    return rows.join(classes, ["band", "class"]).withColumn("block", block).join(met, ["band", "part", "block"]).select("copy", "task")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Group documents whose sets of five-word shingles have Jaccard similarity of at least ``similarity``.

    Returns one row per input row: the id under its own name, ``class_id`` (the
    smallest id that links of such similarity reach, its own included), ``class_size``
    and ``kept``, true for the document with the smallest id. Equal texts are always
    in one class. A null text is in a class of its own, as is a row without an id
    whose class has no id at all; such a row is kept.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    texts = rows.where("text is not null").select("copy", "text")
    signed = stored(spread(texts).mapInArrow(_bands, "copy long, bands array<long>"), "bands")
    banded = signed.select("copy", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("copy").alias("hub"), F.max("copy").alias("top")).where("hub < top")
    groups = components(banded.join(shared, "band").where("copy != hub").select("copy", "hub").distinct())

    members = groups.union(groups.select("root", "root").distinct()).toDF("copy", "root")
    sizes = groups.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("size"))
    members = members.join(sizes, "root").withColumn("blocks", F.ceil(F.col("size") / block_texts).cast("int"))
    block, last = F.pmod(F.xxhash64("copy", F.lit(1)), "blocks").cast("int"), F.col("blocks") - 1
    meets = F.when(block == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array(block))
    near = _links(texts, members.select("copy", "root", F.explode(meets).alias("with")).select("copy", F.xxhash64("root", "with").alias("task")), similarity)

    large = stored(members.where("blocks > 1").select("copy"), "large")
    joined = components(near.join(large, F.col("a") == F.col("copy"), "left_semi"))
    known = large.join(joined, F.col("copy") == F.col("node"), "left").select("copy", F.coalesce("root", "copy").alias("class"))
    bands = signed.join(known, "copy").select(F.explode("bands").alias("band"), "copy", "class").distinct()
    compared = near.union(_links(texts.join(large, "copy", "left_semi"), _across(bands, block_texts), similarity))

    nodes = rows.where("text is not null").groupBy(F.col("copy").alias("node")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    named = class_ids(nodes, compared).withColumnRenamed("node", "copy")
    keyed = rows.select("id", F.when(F.col("text").isNotNull(), F.col("copy")).alias("copy"))
    class_id = F.coalesce("class_id", "id")
    return keyed.join(named, "copy", "left").select(
        F.col("id").alias(id_col),
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.col("id").eqNullSafe(class_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, and rows without an id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
