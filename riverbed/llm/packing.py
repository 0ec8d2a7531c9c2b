"""Documents as token sequences of fixed length, packed with little waste.

Packing is bounded-space online best-fit: pieces arrive one at a time and go where the
least room remains; a fixed number of sequences is open, kept in a bitset by free
space, and where none fits and no more may open, the fullest closes.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.words import slices
from riverbed.operators.partitioning import spread
from riverbed.session import ship_package

CAPACITY = 2048
OPEN_SEQUENCES = 1024
END_ID = 0
#: Documents whose pieces are packed together by one task.
PACK_DOCUMENTS = 20_000
CACHED_CHUNKS = 250_000


#: How byte-level BPE definitions of this kind split text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """Such definitions write a visible Latin-1 character for its byte, and U+0100 onward for the others."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ChunkIds(dict):
    """Token ids of chunks of text, as little-endian unsigned 32-bit numbers, encoded when first asked for."""

    def __init__(self, encoding, lead: str):
        super().__init__()
        self.encoding, self.lead = encoding, lead

    def __missing__(self, chunk: str) -> bytes:
        special = any(token in chunk for token in self.encoding.special_tokens_set)
        text = self.lead + chunk
        ids = self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
        found = self[chunk] = array("I", ids).tobytes()
        return found


class CachedTokenizer:
    """Byte-level BPE that encodes each chunk of text once.

    Tokens of such a tokenizer never reach over a space that follows a visible
    character, so texts are cut at those spaces and the chunks looked up. Past
    ``CACHED_CHUNKS`` chunks the cache starts anew.
    """

    def __init__(self, definition: str):
        import tiktoken

        read = json.loads(definition)
        if read["model"]["type"] != "BPE" or read["pre_tokenizer"].get("type") != "ByteLevel":
            raise ValueError("the tokenizer must be a byte-level BPE definition")
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        names = _byte_names()
        ranks = {bytes(names[c] for c in token): rank for token, rank in read["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.forget()

    def forget(self) -> None:
        self.first, self.spaced = ChunkIds(self.encoding, ""), ChunkIds(self.encoding, " ")

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        if len(self.first) + len(self.spaced) > CACHED_CHUNKS:
            self.forget()
        if re.search(r"\s ", text):
            return b"".join(map(self.first.__getitem__, re.split(r"(?<=\S)(?= )", text)))
        start, *rest = text.split(" ")
        return self.first[start] + b"".join(map(self.spaced.__getitem__, rest))


_TOKENIZERS: dict[int, CachedTokenizer] = {}


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize every text, end it with ``end_id``, and cut what exceeds ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE definition (JSON), read once by the
    Spark driver. Pieces are full except the first. Returns ``id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` and, unless
    ``with_ids`` is false, ``ids``. A null text is empty: one piece with the end only.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(definition.value.encode())
        encoder = _TOKENIZERS.get(key) or _TOKENIZERS.setdefault(key, CachedTokenizer(definition.value))
        for part in slices(batches, "text"):
            owner, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                found = encoder.encode(text or "") + end
                total = len(found) // 4
                begin, number = 0, 0
                while begin < total:
                    size = min(capacity, total - begin) if begin else (total - 1) % capacity + 1
                    cut = found[4 * begin : 4 * (begin + size)]
                    owner.append(row)
                    piece.append(number)
                    start.append(begin)
                    length.append(size)
                    crc.append(zlib.crc32(cut))
                    ids.append(cut if with_ids else b"")
                    begin, number = begin + size, number + 1
            columns = [part.column("id").take(pa.array(owner, pa.int64()))]
            columns += [pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            if with_ids:
                edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(ids), np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])
        # The worker process goes on to other tasks.
        encoder.forget()

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).mapInArrow(run, schema)


class OpenSequences:
    """Sequences that still take pieces, by free space; bit ``n`` tells that one has ``n`` tokens free."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.bits, self.count, self.made = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        number = held.pop()
        if not held:
            self.bits ^= 1 << space
        self.count -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for the next piece."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.count == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            space, number = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(number)
            self.bits |= 1 << left
            self.count += 1
        return number, self.capacity - space


def pack(pieces: DataFrame, tasks: int, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Give every piece a ``sequence_id`` and the ``offset`` where it stands there, without gaps.

    ``pieces`` has ``id``, ``piece`` and ``length`` (1 to ``capacity``) and any further
    columns, which are kept. Pieces are dealt to ``tasks`` tasks and arrive in an order
    fixed by a hash, so that long and short ones mix and reruns give the same result.
    """
    ship_package(pieces.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, first = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [opened.place(length) for length in batch.column("length").to_pylist()]
            batch = batch.append_column("sequence_id", pa.array([first + s for s, _ in placed], pa.int64()))
            yield batch.append_column("offset", pa.array([o for _, o in placed], pa.int64()))

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    mixed = pieces.drop("sequence_id", "offset")
    dealt = mixed.repartition(tasks, "id", "piece").sortWithinPartitions(F.xxhash64("id", "piece"), "id", "piece", "length")
    return dealt.mapInArrow(run, T.StructType([*mixed.schema.fields, *added]))


def default_tokenizer() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Tokenize and pack all documents."""
    tasks = -(-docs.count() // PACK_DOCUMENTS) or 1
    return pack(token_pieces(docs, tokenizer, with_ids=with_ids), tasks).withColumnRenamed("id", "doc_id")
