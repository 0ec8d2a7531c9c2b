"""Words of Arrow text columns as 64-bit fingerprints, computed with NumPy on whole batches.

Every function here works on the bytes of many texts at once, so tokenizing costs
a few array passes per batch instead of Python work per word. Equal words get
equal fingerprints in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PHRASE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


class Alphabet:
    """Which bytes belong to words, and which bytes count as equal."""

    def __init__(self, separators: bytes, lower: bool):
        self.member = np.ones(256, dtype=bool)
        self.member[list(separators)] = False
        folded = np.arange(256)
        if lower:
            folded[ord("A") : ord("Z") + 1] += 32
        self.code = mix(np.arange(1, 257, dtype=np.uint64))[folded]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = values + _BASE
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Words are what stands between ASCII white space, unchanged.
PLAIN = Alphabet(b" \t\n\v\f\r", lower=False)
#: The same with A-Z read as a-z.
FOLDED = Alphabet(b" \t\n\v\f\r", lower=True)
#: Words of ASCII letters and digits and all non-ASCII characters, A-Z read as a-z.
LETTERS = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class Words:
    """The words of several texts in order.

    ``prints`` holds a fingerprint per word, ``starts`` and ``ends`` its bytes in
    ``data``, and text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]`` and bytes
    ``edges[i]`` to ``edges[i + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        count = len(texts)
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + count + 1] if count else np.zeros(1, np.int64)
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw[edges[0] : edges[-1]]
        self.edges = edges = edges - edges[0]
        inside = alphabet.member[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        inner = edges[(edges > 0) & (edges < len(self.data))]
        opens[inner] = inside[inner]
        closes[inner - 1] = inside[inner - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, edges)
        self.prints = self._fingerprints(alphabet.code[self.data[inside]])

    def _fingerprints(self, codes: np.ndarray) -> np.ndarray:
        lengths = self.ends - self.starts
        if not len(lengths):
            return np.zeros(0, np.uint64)
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(codes)) - np.repeat(first, lengths)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(int(lengths.max()), _BASE | np.uint64(1)))
            codes *= powers[place]
            return mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text made of its words in ``keep`` only, with one space between them."""
        word = np.flatnonzero(keep)
        steps = np.zeros(len(self.data) + 1, dtype=np.int8)
        steps[self.starts[word]] += 1
        steps[self.ends[word]] -= 1
        taken = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
        owner = self.owners()[word]
        gaps = self.ends[word[:-1][owner[1:] == owner[:-1]]]
        taken[gaps] = True
        data = self.data.copy()
        data[gaps] = ord(" ")
        offsets = np.concatenate([[0], np.cumsum(taken)])[self.edges]
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[taken])]
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all runs of ``size`` words within one text."""
        prints = phrase_prints(self.prints, size)
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(prints)]
        at = np.flatnonzero(np.arange(len(prints)) + size <= last)
        return at, prints[at]


def phrase_prints(prints: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for every run of ``size`` consecutive word fingerprints."""
    count = len(prints) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, taken, block, width, power = None, 0, prints, 1, _PHRASE_BASE
    left = size
    with np.errstate(over="ignore"):
        while left:
            if left & 1:
                part = block[taken : taken + count]
                factor = np.uint64(pow(int(_PHRASE_BASE), taken, 1 << 64))
                total = part.copy() if total is None else total + part * factor
                taken += width
            left >>= 1
            if left:
                block = block[:-width] + block[width:] * power
                power = power * power
                width *= 2
    return mix(total)


def distinct(owner: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct fingerprints, with text and count, in any order."""
    keys = prints ^ mix(owner.astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return owner[order[first]], prints[order[first]], np.diff(np.append(first, len(keys)))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text at most, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
