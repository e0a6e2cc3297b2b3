"""Find and mask e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Plain patterns give the first spans.  They miss data that runs into other
numbers, such as a card number right after a phone number.  A skip-chain
conditional random field adds those: every token with a digit or an ``@`` is a
node, neighbouring tokens are linked, and so is each token with the one before
it in the text that is the same or has the same digits.  Loopy message passing
over all texts of a batch gives every token its label, so that equal tokens agree
within a text.  The field is trained on what the patterns find.

All work is linear in the length of a text.  Null and empty texts have no spans.
Offsets are in characters, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsmith.llm.tables import read_table
from chainsmith.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is no personal data, then the kinds
# About this many texts are drawn for training the field.
TRAINING_ROWS = 20_000
ROUNDS = 8

Span = tuple[int, int, int]  # start, kind, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No match can start right after a digit, as one from that digit would have come first.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number fits."""
    # A doubled digit counts as the sum of its own digits.
    return (sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 12 <= len(digits) <= 19 and not any(map(str.isalpha, text)) and passes_luhn(digits)


def is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the plain patterns, leftmost and without overlap within a kind."""
    found: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            done = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


@dataclass
class Graph:
    """Tokens of several texts with their features, and links to earlier tokens (neighbours, and same or similar ones)."""

    text: list[int]
    start: list[int]
    end: list[int]
    core: list[str]
    features: list[int]
    neighbours: list[tuple[int, int]]
    repeats: list[tuple[int, int]]


FEATURES = 24


def _features(core: str, digits: int) -> int:
    """Properties of a token as bits."""
    size = next(k for k, most in enumerate((0, 1, 3, 4, 6, 7, 8, 11, 15, 19, 10**9)) if digits <= most)
    at = core.find("@")
    flags = (
        True, core.startswith("+"), "-" in core, "(" in core or ")" in core, 0 < at < core.rfind("."), at >= 0,
        core.count(".") == 3 and is_ip(core), "." in core, any(map(str.isalpha, core)), 12 <= digits <= 19 and is_card(core),
        ":" in core or "/" in core or "=" in core,
    )
    return 1 << size | sum(1 << (11 + k) for k, flag in enumerate(flags) if flag)


def token_graph(texts: Iterable[tuple[int, str]]) -> Graph:
    """The graph of all numbered texts together; texts are never linked with each other."""
    g = Graph([], [], [], [], [], [], [])
    for number, text in texts:
        seen: dict[str, int] = {}
        for m in _TOKEN.finditer(text):
            raw = m[0]
            core = raw.lstrip("\"'<[{,;:.!?")
            start = m.end() - len(core)
            core = core.rstrip("\"'>]},;:.!?)") if "(" not in core else core.rstrip("\"'>]},;:.!?")
            digits = _NOT_DIGIT.sub("", core)
            node = len(g.start)
            if node and g.text[-1] == number and text[g.end[-1] : m.start()].strip("\"'>]},;:.!?)").isspace():
                g.neighbours.append((node - 1, node))
            key = digits if len(digits) >= 7 else core.lower()
            if key in seen:
                g.repeats.append((seen[key], node))
            seen[key] = node
            g.text.append(number)
            g.start.append(start)
            g.end.append(start + len(core))
            g.core.append(core)
            g.features.append(_features(core, len(digits)))
    return g


def _bits(features: np.ndarray) -> np.ndarray:
    return (features[:, None] >> np.arange(FEATURES) & 1).astype(np.float64)


@dataclass(frozen=True)
class SkipChainField:
    """Weights of token features, and potentials of label pairs on neighbours and on repeated tokens."""

    weights: np.ndarray
    neighbour: np.ndarray
    repeat: np.ndarray

    def labels(self, graph: Graph) -> np.ndarray:
        """The most probable label of each token after message passing."""
        own = _bits(np.array(graph.features, np.int64)) @ self.weights
        links = np.array([*graph.neighbours, *graph.repeats], np.int64).reshape(-1, 2)
        if not len(links):
            return own.argmax(1)
        forward = np.repeat(np.stack([self.neighbour, self.repeat]), [len(graph.neighbours), len(graph.repeats)], 0)
        pair = np.concatenate((forward, forward.transpose(0, 2, 1)))
        source, target = np.concatenate((links[:, 0], links[:, 1])), np.concatenate((links[:, 1], links[:, 0]))
        messages = np.zeros((len(source), LABELS))

        def beliefs() -> np.ndarray:
            return own + np.stack([np.bincount(target, messages[:, k], len(own)) for k in range(LABELS)], 1)

        for _ in range(ROUNDS):
            sent = beliefs()[source] - np.roll(messages, len(links), 0)
            sent = np.logaddexp.reduce(sent[:, :, None] + pair, 1)
            messages = (messages + sent - sent.max(1, keepdims=True)) / 2
        return beliefs().argmax(1)


def _pattern_labels(graph: Graph, spans: dict[int, list[Span]]) -> np.ndarray:
    """Each token's label by the patterns: the kind of a span that covers part of it."""
    labels = np.zeros(len(graph.start), np.int64)
    for node, (text, start, end) in enumerate(zip(graph.text, graph.start, graph.end)):
        labels[node] = next((1 + kind for a, kind, b in spans[text] if a < end and start < b), 0)
    return labels


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens by features and label (what = 0) and of label pairs on neighbours (1) and repeats (2)."""
    for rows, _ in pieces(batches):
        texts = dict(enumerate(rows.column("text").to_pylist()))
        graph = token_graph(texts.items())
        labels = _pattern_labels(graph, {k: pattern_spans(t) for k, t in texts.items()})
        out = [np.stack([np.zeros(len(labels), np.int64), np.array(graph.features, np.int64), labels], 1)]
        for what, links in ((1, graph.neighbours), (2, graph.repeats)):
            at = np.array(links, np.int64).reshape(-1, 2)
            out.append(np.stack([np.full(len(at), what), labels[at[:, 0]], labels[at[:, 1]]], 1))
        values, n = np.unique(np.concatenate(out), axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays([*map(pa.array, values.T), pa.array(n)], ["what", "a", "b", "n"])


def train_field(docs: DataFrame, rows: int = TRAINING_ROWS) -> SkipChainField:
    """Fit the field to the patterns' labels on about ``rows`` texts that have a digit or an ``@``.

    Token weights are fitted by gradient ascent, label pairs by how much more often they occur than by chance.
    """
    usable = docs.select("doc_id", F.col("text").cast("string")).where("text rlike '[0-9@]'")
    share = min(1.0, rows / max(1, docs.count()))
    drawn = usable if share == 1 else usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = drawn.select("text").mapInArrow(_examples, "what bigint, a bigint, b bigint, n bigint")
    # The number of feature combinations doesn't grow with the texts.
    table = counts.groupBy("what", "a", "b").agg(F.sum("n").alias("n")).toArrow()
    what, a, b, n = (table[k].to_numpy() for k in ("what", "a", "b", "n"))
    weights = np.zeros((FEATURES, LABELS))
    tokens = what == 0
    if tokens.any():
        x, weight = _bits(a[tokens]), n[tokens] / n[tokens].sum()
        wanted = np.eye(LABELS)[b[tokens]]
        # Kinds are rare, so each label counts alike.
        weight = weight * (wanted / np.maximum(1e-12, weight @ wanted)).sum(1) / LABELS
        for _ in range(2000):
            p = x @ weights
            p = np.exp(p - p.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            weights += 0.5 * (x.T @ ((wanted - p) * weight[:, None]) - 1e-4 * weights)

    def potential(kind: int) -> np.ndarray:
        seen = np.ones((LABELS, LABELS))
        at = what == kind
        np.add.at(seen, (a[at], b[at]), n[at])
        chance = seen.sum(1, keepdims=True) * seen.sum(0, keepdims=True) / seen.sum()
        return np.clip(np.log(seen / chance), -1.0, 2.0)

    return SkipChainField(weights, potential(1), potential(2))


def _repeats(digits: str, numbers: Iterable[str]) -> bool:
    """Whether the digits are one of the phone numbers, or one without its country code."""
    return len(digits) >= 7 and any(n.endswith(digits) and len(n) - len(digits) <= 3 for n in numbers)


def field_spans(graph: Graph, labels: np.ndarray, texts: dict[int, str], base: dict[int, list[Span]]) -> dict[int, list[Span]]:
    """Spans of labelled tokens; neighbours with the same label join as long as they form one number.

    A phone number without a sign of one at its start counts if it repeats another of its text, given in ``base`` or
    found here.
    """
    joined = {b for _, b in graph.neighbours}
    found: dict[int, list[Span]] = {}
    bare: list[tuple[int, Span]] = []
    open_span: tuple[int, int, int, int] | None = None

    def close() -> None:
        if open_span:
            text, start, kind, end = open_span
            part = texts[text][start:end]
            digits = len(_NOT_DIGIT.sub("", part))
            if (0 < part.find("@") < part.rfind("."), is_ip(part), is_card(part), 9 <= digits <= 15 and part[0] in "+(0")[kind]:
                found.setdefault(text, []).append((start, kind, end))
            elif kind == 3:
                bare.append((text, (start, kind, end)))

    for node in np.flatnonzero(labels).tolist():
        text, kind, core = graph.text[node], int(labels[node]) - 1, graph.core[node]
        most = {2: 19, 3: 15}.get(kind, 0)
        if open_span and node in joined and open_span[0] == text and open_span[2] == kind and not core.startswith("+"):
            whole = texts[text][open_span[1] : graph.end[node]]
            if labels[node - 1] == labels[node] and len(_NOT_DIGIT.sub("", whole)) <= most and not (kind == 2 and is_card(core)):
                open_span = (text, open_span[1], kind, graph.end[node])
                continue
        close()
        open_span = (text, graph.start[node], kind, graph.end[node])
    close()
    numbers = {
        text: {_NOT_DIGIT.sub("", texts[text][a:b]) for a, kind, b in [*base[text], *found.get(text, [])] if kind == 3}
        for text in {text for text, _ in bare}
    }
    for text, span in bare:
        if _repeats(_NOT_DIGIT.sub("", texts[text][span[0] : span[2]]), numbers[text]):
            found.setdefault(text, []).append(span)
    return found


def find_spans(texts: dict[int, str], field: SkipChainField) -> dict[int, tuple[list[Span], list[Span]]]:
    """For each numbered text: the patterns' spans, and these with the field's spans that touch none of them."""
    graph = token_graph(texts.items())
    plain = {number: pattern_spans(text) for number, text in texts.items()}
    added = field_spans(graph, field.labels(graph), texts, plain) if graph.start else {}
    out = {}
    for number, base in plain.items():
        more = [s for s in added.get(number, []) if all(s[2] <= a or b <= s[0] for a, _, b in base)]
        out[number] = base, sorted(base + more)
    return out


_SPANS = "array<struct<start:int,kind:int,end:int>>"


def personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans`` (start, number of the kind in ``KINDS``, end), ordered by these.

    Columns of these names that ``docs`` already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kept = docs.drop("pattern_spans", "spans")
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            hints = ((texts.data >= 48) & (texts.data <= 57)) | (texts.data == 64)
            with_hint = np.flatnonzero(np.add.reduceat(hints, texts.bounds[:-1], dtype=np.int64))
            found = find_spans({k: rows.column("text")[k].as_py() for k in with_hint.tolist()}, shared.value)
            columns = [
                pa.array([[dict(zip(("start", "kind", "end"), s)) for s in found[k][which]] if k in found else [] for k in range(len(rows))], span)
                for which in (0, 1)
            ]
            yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, "pattern_spans", "spans"])

    added = StructType.fromDDL(f"pattern_spans {_SPANS}, spans {_SPANS}")
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def masked_text(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span replaced by its kind in angle brackets; where spans overlap, the first one stands."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, s):
        done = F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, s["start"] - state["at"]), F.get(names, s["kind"]))
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(done.alias("done"), s["end"].alias("at")))

    return F.aggregate(
        spans, start, step, lambda state: F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.length(text)))
    )


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of pattern spans by kind in every document, their digest, and all spans as text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    return personal_data(docs, train_field(docs)).select(
        "doc_id", *map(count, range(len(KINDS))), F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
