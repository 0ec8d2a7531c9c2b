"""Removing passages that occur elsewhere, by counting fingerprints of word windows.

A word goes if any window that covers it occurs more than once. That takes only the
number of times each window occurs, not a place to copy it from, so no document is
parsed against reference text and no machine has to hold any.

Counting every window would shuffle one row per word. So the corpus is first cut into
blocks that its words choose, and the same passage yields the same blocks wherever it
stands: the block of a window starts at the window's smallest phrase fingerprint. Only
windows whose block phrase occurs more than once are counted themselves.

The shuffles carry fingerprints of phrases, combined before they are sent, so a
passage that a third of all documents share costs each task one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.words import PLAIN, Words, phrase_prints, slices
from riverbed.operators.partitioning import spread
from riverbed.session import ship_package

WINDOW_WORDS = 35
BLOCK_PHRASE = 8


def _block_starts(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's first word, the word its block starts at, and the phrase fingerprints."""
    prints = phrase_prints(words.prints, phrase)
    width, span = 1, window - phrase + 1
    least, place = prints, np.arange(len(prints))
    while len(least) and width < span:
        step = min(width, span - width)
        ahead = least[step:] < least[:-step]
        place = np.where(ahead, place[step:], place[:-step])
        least = np.where(ahead, least[step:], least[:-step])
        width += step
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))[: len(place)]
    begin = np.flatnonzero(np.arange(len(place)) + window <= last)
    return begin, place[begin], prints


def _flagged(lists: pa.Array, words: Words) -> np.ndarray:
    """True for the words of each text whose places its list names."""
    flags = np.zeros(len(words.prints) + 1, dtype=bool)
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    flags[lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.bounds[:-1], counts)] = True
    return flags


def _rows(part: pa.RecordBatch, words: Words, at: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    owner = np.searchsorted(words.bounds, at, side="right") - 1
    arrays = [
        pa.array(prints.view(np.int64)),
        part.column("doc").take(pa.array(owner)),
        pa.array((at - words.bounds[owner]).astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(arrays, names=["print", "doc", "place"])


def _lone(places: DataFrame, name: str) -> DataFrame:
    """Per document, the places whose fingerprint occurs nowhere else."""
    once = places.groupBy("print").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"), F.min("place").alias("place"))
    return once.where("n = 1").groupBy("doc").agg(F.collect_list("place").alias(name))


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    phrase: int = BLOCK_PHRASE,
) -> DataFrame:
    """Cut every word covered by ``window`` consecutive words that also start anywhere else.

    Words are what stands between ASCII white space. Windows are judged on the
    input, across all documents and within each one, overlapping repeats included.
    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``factors``
    (first word and length of each removed span) and ``text``, the kept words
    joined by one space. Rows that repeat an id and text are documents of their
    own, hence copies of each other. A null text has no words and becomes ''.
    """
    ship_package(docs.sparkSession)
    texts = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    texts = texts.select(F.xxhash64("id", "text").alias("doc"), "id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"), PLAIN)
            _, place, prints = _block_starts(words, window, phrase)
            place = np.unique(place)
            yield _rows(part, words, place, prints[place])

    def copied(part: pa.RecordBatch) -> tuple[Words, np.ndarray]:
        """The first words of windows whose block occurs elsewhere."""
        words = Words(part.column("text"), PLAIN)
        begin, place, _ = _block_starts(words, window, phrase)
        return words, begin[~_flagged(part.column("own_blocks"), words)[place]]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, begin = copied(part)
            yield _rows(part, words, begin, phrase_prints(words.prints, window)[begin])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, begin = copied(part)
            begin = begin[~_flagged(part.column("own_windows"), words)[begin]]
            steps = np.zeros(len(words.prints) + 1, dtype=np.int64)
            steps[begin] += 1
            steps[begin + window] -= 1
            cut = np.cumsum(steps[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(cut)])
            edge = np.zeros(len(cut) + 1, dtype=bool)
            edge[words.bounds] = True
            first = np.flatnonzero(cut & (edge[:-1] | ~np.concatenate([[False], cut[:-1]])))
            last = np.flatnonzero(cut & (edge[1:] | ~np.concatenate([cut[1:], [False]])))
            owner = np.searchsorted(words.bounds, first, side="right") - 1
            factors = pa.StructArray.from_arrays(
                [pa.array((first - words.bounds[owner]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                names=["word", "length"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(np.diff(words.bounds).astype(np.int64)),
                    pa.array(np.diff(before[words.bounds]).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.bounds).astype(np.int32)), factors),
                    words.joined(~cut).cast(pa.string()),
                ],
                names=["id", "n_words", "n_removed", "factors", "text"],
            )

    place = "print long, doc long, place int"
    known = texts.join(_lone(texts.mapInArrow(blocks, place), "own_blocks"), "doc", "left")
    windows = _lone(known.mapInArrow(candidates, place), "own_windows")
    kind = docs.schema[id_col].dataType.simpleString()
    return known.join(windows, "doc", "left").mapInArrow(
        parsed, f"id {kind}, n_words long, n_removed long, factors array<struct<word:int,length:int>>, text string"
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: its words, how many repeated passages take away, and a digest of the rest."""
    return remove_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors"
    )
