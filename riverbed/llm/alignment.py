"""How two tokenizers cut the same texts, and which of their tokens go together.

The tokens of both cover the same bytes. Interval coalescing finds the smallest groups of
tokens that cover equal bytes on both sides, and within a group every two tokens that
overlap are linked. Counted over the corpus, the links tell which tokens of one vocabulary
stand for those of the other.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import stored
from riverbed.llm.packing import CachedTokenizer, _byte_names
from riverbed.llm.token_counts import PIECE_SPACE
from riverbed.llm.words import slices
from riverbed.operators.partitioning import spread
from riverbed.session import ship_package

CACHED_PIECES = 250_000
#: A pair is frequent if it holds more than this share of all links, so there are never more than 500,000.
FREQUENT = 2e-6


class ByteTokens:
    """Byte-level BPE without special tokens: their strings are plain text."""

    def __init__(self, definition: bytes):
        read = json.loads(definition)
        special = {t["content"] for t in read["added_tokens"]}
        vocabulary = {t: i for t, i in read["model"]["vocab"].items() if t not in special}
        read["added_tokens"], read["model"]["vocab"] = [], vocabulary
        self.tokenizer, names = CachedTokenizer(json.dumps(read)), _byte_names()
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(names[c] for c in token)

    def encode(self, text: str) -> bytes:
        """Ids of a space and the text as little-endian unsigned 32-bit numbers."""
        return self.tokenizer.encode(" " + text)


class PieceTokens(dict):
    """A piece tokenizer that puts a space before each text.

    Its pieces hold spaces at their start only, so texts are cut before a space that
    follows another character, and each part is encoded once.
    """

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_proto=definition)
        pieces = [self.model.id_to_piece(n) for n in range(self.model.vocab_size())]
        self.cut = None if any(PIECE_SPACE in p.lstrip(PIECE_SPACE) for p in pieces) else re.compile(f"(?<=[^ {PIECE_SPACE}]) ")
        self.tokens = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(n) else p.replace(PIECE_SPACE, " ").encode() for n, p in enumerate(pieces)
        ]
        self.space = array("I", [self.model.piece_to_id(PIECE_SPACE)]).tobytes()

    def __missing__(self, part: str) -> bytes:
        found = self[part] = array("I", self.model.encode(part)).tobytes() if part else self.space
        return found

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers."""
        if len(self) > CACHED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self.cut.split(text) if self.cut else [text]))


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group two sequences of tokens that cover the same bytes, given the size of each token.

    Returns the order of all tokens by start (those of A count first, then those of B) and
    the number of each one's group. A group ends where the next start reaches the furthest end so far.
    """
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort([ends, starts])
    reach = np.maximum.accumulate(ends[order])
    fresh = np.concatenate([[0], starts[order][1:] >= reach[:-1]]) if len(order) else order
    return order, np.cumsum(fresh)


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in A and B whose tokens share a byte."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    first = np.searchsorted(b_ends, a_ends - a_sizes, side="right")
    count = np.searchsorted(b_ends - b_sizes, a_ends, side="left") - first
    a = np.repeat(np.arange(len(a_sizes)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)


class Aligner:
    """Aligns the texts of Arrow arrays."""

    def __init__(self, a_definition: bytes, b_definition: bytes):
        self.sides = ByteTokens(a_definition), PieceTokens(b_definition)
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        most = max(map(len, self.sizes))
        self.written = [b"%c%d" % (mark, n) for mark in b",|;" for n in range(most)]
        self.most = most

    def _encode(self, text: str | None) -> list[bytes]:
        """Ids of both sides, or none where a side doesn't give the text back."""
        if not text:
            return [b"", b""]
        found, want = [side.encode(text) for side in self.sides], b" " + text.encode()
        for side, ids in zip(self.sides, found):
            if b"".join(map(side.tokens.__getitem__, memoryview(ids).cast("I"))) != want:
                return [b"", b""]
        return found

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray]:
        """Counts and group digests of each text, and of each link its text and its pair of ids."""
        encoded = [self._encode(text) for text in texts]
        a, b = (np.frombuffer(b"".join(e[n] for e in encoded), "<u4").astype(np.int64) for n in (0, 1))
        n_a, n_b = (np.array([len(e[n]) // 4 for e in encoded], np.int64) for n in (0, 1))
        a_sizes, b_sizes = self.sizes[0][a], self.sizes[1][b]
        order, group = coalesce(a_sizes, b_sizes)
        owner = np.concatenate([np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b)])

        # Tokens by group, those of A first; each one is written after a mark that tells what begins there.
        is_b = order >= len(a)
        by_group = np.argsort(2 * group + is_b, kind="stable")
        group, is_b, ids = group[by_group], is_b[by_group], np.concatenate([a, b])[order[by_group]]
        fresh = np.diff(group, prepend=-1) > 0
        turn = is_b & ~np.concatenate([[False], is_b[:-1]]) if len(is_b) else is_b
        written = list(map(self.written.__getitem__, (ids + self.most * (turn + 2 * fresh)).tolist()))
        edges = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        digests = [sha256(b"".join(written[i:j])[1:]).hexdigest() if i < j else "" for i, j in zip(edges, edges[1:])]

        n_groups = np.bincount(owner[order[by_group]][fresh], minlength=len(texts))
        at_a, at_b = overlaps(a_sizes, b_sizes)
        of = owner[at_a]
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(of, minlength=len(texts)), "groups_sha256": digests}
        return counts, of, a[at_a] * len(self.sizes[1]) + b[at_b]


def _distinct(owner: np.ndarray, pairs: np.ndarray, texts: int) -> list[pa.Array]:
    """Each text's different pairs in order, and how many links hold each, as two list columns."""
    order = np.lexsort([pairs, owner])
    owner, pairs = owner[order], pairs[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(pairs) != 0)])) if len(order) else order
    edges = pa.array(np.searchsorted(owner[first], np.arange(texts + 1)).astype(np.int32))
    times = np.diff(np.append(first, len(order))).astype(np.int32)
    return [pa.ListArray.from_arrays(edges, pa.array(values)) for values in (pairs[first], times)]


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, at = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
        n = np.bincount(at, batch.column("times").flatten().to_numpy(), minlength=len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n)], names=["pair", "n"])


def _definition(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_tokenizers() -> tuple[str, str]:
    """A byte-level and a piece tokenizer in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _aligned(docs: DataFrame, a_definition: bytes, b_definition: bytes) -> DataFrame:
    """Counts, group digests and links of every text; ``row`` numbers the rows of the stored table."""
    shared = docs.sparkSession.sparkContext.broadcast((a_definition, b_definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for part in slices(batches, "text"):
            counts, owner, pairs = aligner.align(part.column("text").to_pylist())
            columns = {"id": part.column("id")} | {name: pa.array(values) for name, values in counts.items()}
            columns |= zip(("pairs", "times"), _distinct(owner, pairs, part.num_rows))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return stored(spread(docs).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "aligned")


def pair_table(aligned: DataFrame, b_tokens: int) -> DataFrame:
    """Links of the whole corpus per pair: ``pair``, ``n``, and ``best``, whether no other pair of its B token has more."""
    counted = aligned.select("pairs", "times").mapInArrow(_pair_counts, "pair long, n long")
    counted = stored(counted.groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    token = F.pmod("pair", F.lit(b_tokens)).alias("token")
    most = counted.groupBy(token).agg(F.max("n").alias("most"))  # a row per token of the vocabulary
    return counted.withColumn("token", token).join(F.broadcast(most), "token").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare how a byte-level BPE (A, JSON) and a piece tokenizer (B, .model) cut every text.

    Both read a space and the text, whose special strings are plain text. Returns per row
    ``id_col``, the tokens ``n_a`` and ``n_b``, ``n_groups`` of tokens that cover equal bytes,
    ``n_links`` between tokens that overlap, ``n_best`` links whose pair is the most frequent
    one of its B token in the whole corpus, ``count_sum`` of the corpus-wide counts of all
    links' pairs, and ``groups_sha256`` of the groups (``a1,a2|b1;a3|b2,b3``). A text that is
    null, empty, or not given back by both tokenizers has no tokens: zeros and an empty
    digest. Other columns are left out.

    Frequent pairs are looked up where the texts are; only rare ones are shuffled, so no pair
    brings many rows into one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definitions = _definition(byte_tokenizer), _definition(piece_tokenizer)
    aligned = _aligned(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), *definitions)
    pairs = stored(pair_table(aligned, len(PieceTokens(definitions[1]).tokens)), "pairs")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") > FREQUENT * total
    known = pairs.where(often).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([known[name].to_numpy() for name in known.column_names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            wanted, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            found = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], owner[found], times[found] * best[at[found]])
            np.add.at(sums[1], owner[found], times[found] * n[at[found]])
            rest = np.searchsorted(owner[~found], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(rest), pa.array(values[~found])) for values in (wanted, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *lists], names=["row", "n_best", "count_sum", "pairs", "times"])

    near = aligned.select("row", "pairs", "times").mapInArrow(run, "row long, n_best long, count_sum long, pairs array<long>, times array<int>")
    near = stored(near, "links")
    rare = near.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    rare = rare.join(pairs.where(~often), rare["pairs"] == pairs["pair"])
    far = rare.select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = near.select("row", "n_best", "count_sum").unionByName(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.drop("pairs", "times").join(sums, "row").select(F.col("id").alias(id_col), *columns)
