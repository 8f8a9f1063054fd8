"""Word hashes of many texts at once, in NumPy, and ways to cut batches of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
_SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LONGEST = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_POWER = np.cumprod(np.full(_LONGEST, 0x9E3779B97F4A7C15, np.uint64))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring word sequences from the hashes of both."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


class Words:
    """The words of some texts: hashes, byte ranges, and each text's range of words.

    Words are runs of bytes other than ASCII white space, taken as they are.
    """

    def __init__(self, texts: pa.StringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        base = int(offsets[0]) if len(offsets) else 0
        size = int(offsets[-1]) - base if len(offsets) else 0
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8, size, base) if size else np.zeros(0, np.uint8)
        borders = (offsets - base).astype(np.int64)
        word = ~_SEPARATOR[self.data]
        before = np.zeros(size, bool)
        before[1:] = word[:-1]
        before[borders[borders < size]] = False
        self.starts = np.flatnonzero(word & ~before)
        after = np.zeros(size, bool)
        after[:-1] = word[1:]
        ends = borders[borders > 0] - 1
        after[ends] = False
        self.ends = np.flatnonzero(word & ~after) + 1
        self.texts = np.searchsorted(self.starts, borders)
        self.hashes = self._hash(word)

    def _hash(self, word: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        at = np.flatnonzero(word)
        firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        within = np.arange(len(at)) - np.repeat(firsts, lengths)
        values = _BYTE_VALUE[self.data[at]] * _POWER[within & (_LONGEST - 1)]
        return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))

    def sequences(self, n: int) -> np.ndarray:
        """Hashes of the ``n`` words from each word on, also across texts; short at the end.

        Built by doubling: two halves of equal length make one of twice the length.
        """
        out, length = None, 0
        power, size = self.hashes, 1
        while size <= n:
            if n & size:
                out = power if out is None else joined(power[:max(0, len(out) - size)], out[size:])
                length += size
            power = joined(power[:max(0, len(power) - size)], power[size:])
            size *= 2
        return out


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about SLICE_BYTES together, or are a single row."""
    texts = batch.column(column)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield batch.slice(at, end - at)
        at = end


def whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables in which no run of equal numbers in ``column`` is cut, with the borders of the runs."""
    def ready(rows: list[pa.RecordBatch]):
        table = pa.Table.from_batches(rows).combine_chunks()
        values = table[column].to_numpy()
        return table, [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(column).to_numpy()
        changes = np.flatnonzero(values[1:] != values[:-1])
        last = int(changes[-1]) + 1 if len(changes) else 0
        if waiting and (last or waiting[-1].column(column)[0].as_py() != values[0]):
            yield ready([*waiting, batch.slice(0, last)] if last else waiting)
            waiting = []
        elif last:
            yield ready([batch.slice(0, last)])
        waiting.append(batch.slice(last))
    if waiting:
        yield ready(waiting)
