"""Periodic runs in texts: stretches in which the same words come again and again, and texts without the repeats.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are the same) that is at least
``MIN_WORDS`` and three periods long, and that no neighbouring word continues.

Short periods are found by comparing each word with the one ``q`` places on.  For longer ones the texts are read at
several scales.  A scale covers periods from ``low`` to ``high`` and hashes every passage of ``high`` words; the
smallest hash in each window of passages is a minimizer.  Inside a run the windows repeat at the distance of the
period, and so do their minimizers.  As a passage is no shorter than the period, it doesn't come again any sooner, so
each run has two neighbouring equal minimizers exactly one period apart.  Such pairs are the seeds, which are extended
word by word in both directions; the windows are narrow enough for every run of three periods to hold a pair.

Texts are read whole.  The work grows with the length of a text times the number of scales, which grows with the
logarithm of its length.  Words are compared by 64-bit hashes of their exact bytes.

A text that is null or has no words has no runs, and its shortened text is empty.  Repeated rows are judged alike.
Columns of the table named like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from chainsmith.llm.words import mix, pieces, span_hashes

MIN_WORDS = 24
PERIODS = 3
# Up to this period words are compared directly.
SHORT_PERIODS = 16

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_ARROW_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_STEP, _BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def _least_words(period: int) -> int:
    return max(MIN_WORDS, PERIODS * period)


def _matching_stretches(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all long enough stretches in which words ``lag`` apart are the same."""
    same = np.zeros(len(words) - lag + 2, np.int8)
    same[1:-1] = words[lag:] == words[:-lag]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[0::2], edges[1::2] + lag
    enough = ends - starts >= _least_words(lag)
    return starts[enough], ends[enough]


def _passage_hashes(sums: np.ndarray, back: np.ndarray, length: int) -> np.ndarray:
    """A hash of each passage of ``length`` words, from sums over words weighted by place."""
    return mix((sums[length:] - sums[:-length]) * back[: len(sums) - length])


def _over_windows(smaller_or_larger, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = smaller_or_larger(values[:-step], values[step:])
        done += step
    return values


def _minimizers(values: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest value in each window, equal ones included."""
    edge = np.zeros(window - 1, np.uint64)
    least = np.concatenate((edge, _over_windows(np.minimum, values, window), edge))
    # No window around a place has a minimum above its value, so the largest equals it where one is taken there.
    return np.flatnonzero(_over_windows(np.maximum, least, window) == values)


def _extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` in which words ``lag`` apart are the same, compared in steps that double."""
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        other = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if len(other):
            start = low + int(other[-1]) + 1
            break
        start, step = low, step * 2
    end, step = at, 64
    while end + lag < len(words):
        high = min(len(words) - lag, end + step)
        other = np.flatnonzero(words[end:high] != words[end + lag : high + lag])
        if len(other):
            end += int(other[0])
            break
        end, step = high, step * 2
    return start, end + lag


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in ``words``, a row of start, end and period each, by start and period.

    Texts may follow each other if a word that occurs nowhere else stands between them; ``longest`` is the number of
    words of the longest one.
    """
    found: dict[tuple[int, int], int] = {}  # the smallest period of each stretch

    def add(start: int, end: int, period: int) -> None:
        found[start, end] = min(period, found.get((start, end), period))

    for lag in range(1, min(SHORT_PERIODS, longest // PERIODS) + 1):
        for start, end in zip(*(edge.tolist() for edge in _matching_stretches(words, lag))):
            add(start, end, lag)
    low = SHORT_PERIODS + 1
    if longest >= PERIODS * low:
        steps = np.full((2, len(words) + 1), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = _STEP, _BACK
        ahead, back = np.multiply.accumulate(steps, axis=1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words) * ahead[:-1])))
    while longest >= PERIODS * low:
        high = low * 4 // 3
        values = _passage_hashes(sums, back, high)
        # A run of three periods holds a window and its repeat if window + high <= 2 * low + 1.
        places = _minimizers(values, 2 * low + 1 - high)
        order = places[np.argsort(values[places], kind="stable")]
        distance = np.diff(order)
        pair = (values[order[1:]] == values[order[:-1]]) & (distance >= low) & (distance <= high)
        seeds, lags = order[:-1][pair], distance[pair]
        by_lag = np.lexsort((seeds, lags))
        seeds, lags = seeds[by_lag], lags[by_lag]
        k = 0
        while k < len(seeds):
            lag = int(lags[k])
            start, end = _extent(words, int(seeds[k]), lag)
            if end - start >= _least_words(lag):
                add(start, end, lag)
            others = int(np.searchsorted(lags, lag, side="right"))
            k = max(k + 1, k + int(np.searchsorted(seeds[k:others], end - lag)))  # on past the seeds of this stretch
        low = high + 1
    rows = sorted((start, period, end) for (start, end), period in found.items())
    return np.array([(start, end, period) for start, period, end in rows], np.int64).reshape(-1, 3)


def _without_repeats(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, first: np.ndarray
) -> pa.Array:
    """The kept words of each text, joined by one space; ``first`` is the index of each text's first word."""
    before = np.concatenate(([0], np.cumsum(kept)))[first]
    starts, ends = starts[kept], ends[kept]
    # After each word stands at least one byte, which becomes the space, except after the last word of a text.
    lengths = ends - starts + 1
    lengths[before[1:][before[1:] > before[:-1]] - 1] -= 1
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    joined = data[source]
    joined[source == np.repeat(ends, lengths)] = 32
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets[before].astype(np.int64)), pa.py_buffer(joined)).cast(pa.string())


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in pieces(batches, lower=False):
        starts, ends, first = texts.words()
        sizes = np.diff(first)
        # A word of its own after each text keeps runs within texts.
        number = np.repeat(np.arange(len(rows)), sizes)
        words = mix(np.arange(len(starts) + len(rows), dtype=np.uint64))
        words[np.arange(len(starts)) + number] = span_hashes(texts.data, starts, ends)
        runs = find_runs(words, int(sizes.max(initial=0)))
        text = np.searchsorted(first[1:] + np.arange(len(rows)), runs[:, 0], side="right")
        runs[:, :2] -= text[:, None]
        repeats = np.zeros(len(starts) + 1, np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeats, runs[:, 1], -1)
        kept = np.cumsum(repeats[:-1]) == 0
        bounds = np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32)
        columns = (runs[:, 0] - first[text], runs[:, 1] - runs[:, 0], runs[:, 2])
        listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_ARROW_RUN)))
        shortened = _without_repeats(texts.data, starts, ends, kept, first)
        yield pa.RecordBatch.from_arrays([*rows.columns, listed, shortened], [*rows.schema.names, "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    ``collapsed`` is the text's words without those that a run repeats after its first period, joined by one space.
    """
    kept = docs.drop("runs", "collapsed").withColumn("text", F.col("text").cast("string"))
    added = [StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())]
    return kept.mapInArrow(_judge, StructType([*kept.schema, *added]))


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most periods (ties: the first, then the shorter period); null where there is none.

    Quotients are told apart exactly for texts of up to 60 million words.
    """
    ranked = F.transform(runs, lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run")))
    return F.array_max(ranked)["run"]
