"""Words of many texts at once, found on the UTF-8 bytes of an Arrow column.

A Spark task hands its Arrow batches to :func:`pieces`, which cuts them into
slices of about a megabyte, so that the arrays computed per byte stay small
however many rows a batch holds.  Spans, word counts and hashes then cost a few
vectorised passes over the bytes instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_CODES = np.arange(256)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
# True where a byte belongs to a word: anything but ASCII white space.
NOT_SPACE = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
# True where a byte belongs to a word: ASCII digits, lower-case letters, and everything beyond ASCII.
ALPHANUMERIC = ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass(frozen=True)
class Texts:
    """Bytes of several texts, a line feed after each, A-Z lower-cased if asked for; text i starts at ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    def words(self, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end offsets of all words, and the index of each text's first word (one more at the end)."""
        inside = in_word[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[0::2], edges[1::2]
        return starts, ends, np.searchsorted(starts, self.bounds)


def texts_of(column: pa.Array, lower: bool = True) -> Texts:
    """The texts of an Arrow string column; a null counts as the empty text."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    nothing, line_feed = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    ended = pc.binary_join_element_wise(filled, nothing, line_feed)
    _, offsets, data = ended.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(ended) + 1, ended.offset * 8)
    raw = np.frombuffer(data, np.uint8, bounds[-1] - bounds[0], bounds[0]) if len(ended) else np.zeros(0, np.uint8)
    return Texts(LOWER[raw] if lower else raw, bounds - bounds[0])


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = PIECE_BYTES, lower: bool = True
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches holding about ``max_bytes`` of text each (a longer text comes alone and whole)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64) + 1)
        row = 0
        while row < len(batch):
            limit = (ends[row - 1] if row else 0) + max_bytes
            stop = max(row + 1, int(np.searchsorted(ends, limit, side="right")))
            part = batch.slice(row, stop - row)
            yield part, texts_of(part.column(column), lower)
            row = stop


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes in every task."""
    powers, inverse = _powers_upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(text: str, in_word: np.ndarray = NOT_SPACE) -> np.ndarray:
    """Hashes of the words of one text, in order."""
    texts = texts_of(pa.array([text]))
    starts, ends, _ = texts.words(in_word)
    return span_hashes(texts.data, starts, ends)


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as an Arrow binary column."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]
    ).cast(pa.binary())
