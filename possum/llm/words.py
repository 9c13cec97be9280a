"""White-space separated words of many texts at once, as numpy arrays.

Tasks that get texts as Arrow batches cut them into slices of half a megabyte
and find and hash all words of a slice with whole-array operations, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xBF58476D1CE4E5B9)
_C = np.uint64(0x94D049BB133111EB)
# Keeps the first k bytes of eight, read as a little-endian number.
_FIRST = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_LONG_WORD = 64


def mix(x: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64-bit numbers (every input bit reaches every output bit)."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two things in this order, from the hash of each."""
    return mix(left * _A + right)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes in each; a text stays whole."""
    for batch in batches:
        ends = _bounds(batch.column(column))[1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size)))
            yield batch.slice(at, to - at)
            at = to


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.Table]:
    """Rows sorted by ``column`` as tables of about ``size`` bytes that never part the rows of one value."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(values, values[-1]))
        grown = sum(b.nbytes for b in held) + batch.nbytes
        if grown > size and (cut or (held and held[-1].column(column)[-1].as_py() != values[0])):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _bounds(texts: pa.Array) -> np.ndarray:
    """Byte positions of the texts in their own data, from 0; one more than there are texts."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    at = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1]
    return at.astype(np.int64) - int(at[0])


class Words:
    """Where the words of some texts lie.

    ``data`` holds the UTF-8 bytes of all texts, ``starts`` and ``ends`` the
    byte range of each word, and words ``first[i]`` to ``first[i + 1]`` belong
    to text i. A null text has no words. ``gap`` tells for each byte whether it
    parts words, which white space does if nothing else is given.
    """

    def __init__(self, texts: pa.Array, gap: np.ndarray = _SPACE):
        if texts.null_count:
            texts = texts.fill_null("")
        self.bounds = _bounds(texts)
        size = int(self.bounds[-1])
        self.padded = np.zeros(size + 8, dtype=np.uint8)
        if size:
            kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
            begin = int(np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset])
            self.padded[:size] = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[begin:begin + size]
        self.data = self.padded[:size]
        space = gap[self.data]
        begins = ~space
        ends = begins.copy()
        begins[1:] &= space[:-1]
        ends[:-1] &= space[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < size)]
        begins[cuts] = ~space[cuts]
        ends[cuts - 1] = ~space[cuts - 1]
        self.space = space
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def joined(self, picked: np.ndarray, first: np.ndarray) -> pa.LargeBinaryArray:
        """Words ``picked[first[i]:first[i + 1]]``, one space between them, as text i (UTF-8)."""
        ends = np.cumsum(self.ends[picked] - self.starts[picked] + 1)
        at = np.concatenate(([0], ends))
        source = np.arange(at[-1]) + np.repeat(self.starts[picked] - at[:-1], np.diff(at))
        out = self.padded[source]
        out[ends - 1] = 0x20
        # The space after a text's last word goes: texts start one byte later for each text before.
        full = np.flatnonzero(np.diff(first))
        out = np.delete(out, at[first[full + 1]] - 1)
        sizes = at[first[1:]] - at[first[:-1]]
        sizes[full] -= 1
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(out)])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return hash_ranges(self.padded, self.starts, self.ends)


def hash_ranges(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ``padded`` has eight spare bytes at its end."""
    eight = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = mix(eight[starts] & _FIRST[np.minimum(length, 8)]) + length.astype(np.uint64) * _A
    at, rest = 8, np.flatnonzero((length > 8) & (length <= _LONG_WORD))
    while len(rest):
        left = length[rest] - at
        out[rest] = chained(out[rest], eight[starts[rest] + at] & _FIRST[np.minimum(left, 8)])
        at, rest = at + 8, rest[left > 8]
    for i in np.flatnonzero(length > _LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(padded[starts[i]:ends[i]])
    return mix(out)
