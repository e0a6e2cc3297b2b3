"""Find passages of benchmark items in training texts with a BM25 index and block-max WAND.

The index holds the benchmark items.  Every passage of every text is a query
against it.  Scores are shares: an item that is asked with its own words scores
1.  All items that a passage scores at or above the threshold are retrieved and
then verified in windows of twice the item's own length: one of them must reach
the threshold too, and hold most adjacent word pairs of the item's question and
at least half of those of its answer.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with
A-Z lower-cased.  An item's answer is its last sentence, or the last quarter of
its words if there is only one.  Items and texts without words match nothing.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import InitVar, dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.llm.tables import read_table, settle
from chainsmith.llm.words import ALPHANUMERIC, hash_words, pieces, span_hashes

THRESHOLD = 0.6
QUESTION_OVERLAP = 0.8
ANSWER_OVERLAP = 0.5
# Benchmark text per index: with more, there are several indexes, and the texts are read once for each.
INDEX_BYTES = 16 << 20
BLOCK_ITEMS = 16
# The part of the threshold that frequent words may bring; passages are searched only where rarer words bring the rest.
COMMON_PART = 0.7
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_LAST_SENTENCE = re.compile(r"(?s)(.*[.!?]\s+)(\S.*)")


def split_item(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of an item's question and of its answer."""
    parts = _LAST_SENTENCE.fullmatch(text.strip())
    if parts and len(answer := hash_words(parts[2], ALPHANUMERIC)) and len(question := hash_words(parts[1], ALPHANUMERIC)):
        return question, answer
    words = hash_words(text, ALPHANUMERIC)
    cut = len(words) - max(1, len(words) // 4)
    return words[:cut], words[cut:]


def _pairs(words: np.ndarray) -> set:
    """Adjacent word pairs; a single word stands for itself."""
    w = words.tolist()
    return set(zip(w, w[1:])) if len(w) > 1 else set(w)


@dataclass
class _Postings:
    """A word's items in order with its share of their scores, and the largest share in each block of items."""

    items: list[int]
    shares: list[float]
    most: float
    block_most: dict[int, float]


@dataclass(frozen=True)
class WordStatistics:
    """Number of items, their mean and largest length in words, and in how many of them each word stands."""

    items: int
    mean_length: float
    longest: int
    frequency: dict[int, int]


@dataclass
class BenchmarkIndex:
    """BM25 index of items given as (item_id, text).

    Where these are only some of the items, ``statistics`` are those of all items, for each word that stands in these.
    """

    entries: list[tuple[int | None, str]]
    threshold: float = THRESHOLD
    statistics: InitVar[WordStatistics | None] = None
    parts: list[tuple[np.ndarray, np.ndarray]] = field(init=False)
    postings: dict[int, _Postings] = field(init=False)

    def __post_init__(self, statistics: WordStatistics | None) -> None:
        self.parts = [split_item(text) for _, text in self.entries]
        counts = [Counter(np.concatenate(p).tolist()) for p in self.parts]
        sizes = [c.total() for c in counts]
        if statistics is None:
            mean = sum(sizes) / max(1, sum(s > 0 for s in sizes))
            statistics = WordStatistics(len(counts), mean, max(sizes, default=0), Counter(w for c in counts for w in c))
        frequency, mean = statistics.frequency, max(1.0, statistics.mean_length)
        found: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, count in enumerate(counts):
            length = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * sizes[item] / mean)
            weight = {
                w: math.log(1 + (statistics.items - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (1 + _SATURATION) / (n + length)
                for w, n in count.items()
            }
            total = sum(weight.values())
            for w, value in weight.items():
                found[w].append((item, value / total))
        self.postings = {}
        for w, entries in found.items():
            blocks: dict[int, float] = {}
            for item, share in entries:
                blocks[item // BLOCK_ITEMS] = max(share, blocks.get(item // BLOCK_ITEMS, 0.0))
            self.postings[w] = _Postings([i for i, _ in entries], [s for _, s in entries], max(blocks.values()), blocks)
        # The most frequent words, as long as together they bring no item near the threshold.
        common_part, common = np.zeros(len(counts)), set()
        for w in sorted(found, key=lambda w: (-frequency[w], w)):
            more = common_part.copy()
            for item, share in found[w]:
                more[item] += share
            if more.max() >= COMMON_PART * self.threshold:
                break
            common_part = more
            common.add(w)
        self.rare_needed = self.threshold * (1 - 1e-9) - (common_part.max() if len(counts) else 0)
        self.vocabulary = np.array(sorted(set(found) - common), np.uint64)
        rare = [found[w] for w in self.vocabulary.tolist()]
        self.rare_first = np.cumsum([0, *map(len, rare)])
        self.rare_items = np.array([i for entries in rare for i, _ in entries], np.int64)
        self.rare_shares = np.array([s for entries in rare for _, s in entries])
        self.longest = statistics.longest
        # A quick test by sixteen bits of the hash keeps most words from being looked up.
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary & np.uint64(0xFFFF)] = True

    def search(self, words: Iterable[int]) -> list[tuple[int, float]]:
        """All items that reach the threshold for a passage's words, by block-max WAND.

        Cursors stand at items in order.  The pivot is the first item that the bounds of the words up to it could
        bring to the threshold; if the bounds of its block can't, the cursors skip the block.
        """
        lists = [self.postings[w] for w in set(words) if w in self.postings]
        heap = [(p.items[0], k, 0) for k, p in enumerate(lists)]
        heapq.heapify(heap)
        found, least = [], self.threshold * (1 - 1e-9)
        while heap:
            bound, passed = 0.0, []
            while heap and bound < least:
                cursor = heapq.heappop(heap)
                passed.append(cursor)
                bound += lists[cursor[1]].most
            if bound < least:
                break
            pivot = passed[-1][0]
            while heap and heap[0][0] == pivot:
                passed.append(heapq.heappop(heap))
            block = pivot // BLOCK_ITEMS
            if sum(lists[k].block_most.get(block, 0.0) for _, k, _ in passed) >= least:
                score, target = 0.0, pivot + 1
                for _, k, at in passed:
                    p = lists[k]
                    while at < len(p.items) and p.items[at] < pivot:
                        at += 1
                    if at < len(p.items) and p.items[at] == pivot:
                        score += p.shares[at]
                if score >= least:
                    found.append((pivot, score))
            else:  # words not passed yet may add to later items of the block
                target = min((block + 1) * BLOCK_ITEMS, heap[0][0] if heap else math.inf)
            for _, k, at in passed:
                p = lists[k]
                while at < len(p.items) and p.items[at] < target:
                    at += 1
                if at < len(p.items):
                    heapq.heappush(heap, (p.items[at], k, at))
        return found

    def passages(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Passages (text, from word, to word) whose rare words leave an item within reach of the threshold.

        A text is read in passages of twice the longest item, each starting half a passage after the one before, so
        every copy of an item lies whole in one of them.
        """
        if not len(self.vocabulary):
            return
        near = np.flatnonzero(self.maybe[words & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.vocabulary, words[near]), len(self.vocabulary) - 1)
        hit = self.vocabulary[at] == words[near]
        near, at = near[hit], at[hit]
        text = np.searchsorted(first, near, side="right") - 1
        strips = np.diff(first) // self.longest + 1
        begins = np.cumsum(strips) - strips  # number of each text's first passage
        step = (near - first[text]) // self.longest
        # Each word belongs to the passage that starts in its strip and to the one before.
        passage = np.concatenate((begins[text] + step, (begins[text] + step - 1)[step > 0]))
        at = np.concatenate((at, at[step > 0]))
        count = (self.rare_first[1:] - self.rare_first[:-1])[at]
        place = np.repeat(self.rare_first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        key, same = np.unique(np.repeat(passage, count) * len(self.entries) + self.rare_items[place], return_inverse=True)
        reached = np.bincount(same, self.rare_shares[place], len(key)) >= self.rare_needed
        for number in np.unique(key[reached] // len(self.entries)).tolist():
            text = int(np.searchsorted(begins, number, side="right")) - 1
            begin = int(first[text]) + (number - int(begins[text])) * self.longest
            yield text, begin, min(begin + 2 * self.longest, int(first[text + 1]))

    def verify(self, passage: np.ndarray, item: int) -> tuple[float, float, float] | None:
        """Best score of an item in the windows of a passage that hold it, with the overlaps of question and answer."""
        parts = self.parts[item]
        pairs = [_pairs(p) for p in parts]
        own = np.unique(np.concatenate(parts))
        shares = {w: (p := self.postings[w]).shares[bisect_left(p.items, item)] for w in own.tolist()}
        size = sum(map(len, parts))
        step = max(1, size // 8)
        best = None
        # A window starts at most a step before each of the item's words.
        for begin in (np.unique(np.flatnonzero(np.isin(passage, own)) // step) * step).tolist():
            window = passage[begin : begin + 2 * size]
            single = set(window.tolist())
            score = sum(share for w, share in shares.items() if w in single)
            if score < self.threshold * (1 - 1e-9):
                continue
            present = _pairs(window) | single
            question, answer = (len(p & present) / max(1, len(p)) for p in pairs)
            if (question >= QUESTION_OVERLAP or not len(parts[0])) and answer >= ANSWER_OVERLAP:
                best = max(best or (0.0, 0.0, 0.0), (min(1.0, score), question, answer))
        return best

    def leaks(self, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Verified items by (text, item): best score, and overlaps of question and answer."""
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, begin, end in self.passages(words, first):
            passage = words[begin:end]
            for item, _ in self.search(passage.tolist()):
                if scores := self.verify(passage, item):
                    found[text, item] = max(found.get((text, item), scores), scores)
        return found


def _item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        words = [np.concatenate(split_item(text)).view(np.int64) for text in rows.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([rows.column("shard"), pa.array(words, pa.list_(pa.int64()))], ["shard", "words"])


def _shared_statistics(items: DataFrame) -> Callable[[int], WordStatistics]:
    """For each ``shard`` of the items, the statistics of all items for the words of that shard."""
    listed = settle(items.select("shard", "text").mapInArrow(_item_words, "shard bigint, words array<bigint>"))
    size = F.size("words")
    total, mean, longest = listed.agg(F.count("*"), F.sum(size) / F.greatest(F.count_if(size > 0), F.lit(1)), F.max(size)).first()
    words = settle(
        listed.select("shard", F.explode(F.array_distinct("words")).alias("word")).groupBy("word", "shard").agg(F.count("*").alias("n"))
        .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("shard").alias("shards"))
    )

    def of_shard(shard: int) -> WordStatistics:
        own = words.where(F.array_contains("shards", F.lit(shard).cast("bigint"))).select("word", "n").toArrow()
        return WordStatistics(total, mean, longest, dict(zip(own["word"].to_numpy().view(np.uint64).tolist(), own["n"].to_pylist())))

    return of_shard


def _indexes(benchmark: DataFrame, threshold: float) -> Iterator[BenchmarkIndex]:
    """Indexes of about ``INDEX_BYTES`` of items each, one after the other; all weigh words alike."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // INDEX_BYTES
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)).cast("bigint"))
    statistics = _shared_statistics(items) if shards > 1 else lambda shard: None
    for shard in range(shards):
        part = items.where(F.col("shard") == shard)
        yield BenchmarkIndex(sorted(((r[0], r[1]) for r in part.collect()), key=repr), threshold, statistics(shard))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """A row per text and benchmark item found in it: ``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    Repeated rows of ``docs`` or ``benchmark`` give repeated results.
    """
    spark = docs.sparkSession

    def find(index: BenchmarkIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for rows, texts in pieces(batches):
                starts, ends, first = texts.words(ALPHANUMERIC)
                found = index.leaks(span_hashes(texts.data, starts, ends), first)
                values = [(rows.column("doc_id")[t].as_py(), index.entries[i][0], *scores) for (t, i), scores in found.items()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*values), (pa.int64(), pa.int64(), *[pa.float64()] * 3))]
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            run, "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
        )

    return reduce(DataFrame.unionByName, map(find, _indexes(benchmark, threshold)))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in the documents."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
