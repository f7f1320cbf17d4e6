"""Secret scan: fixed patterns, and a linear-chain conditional random field beyond them.

The field tags every token of a line as the beginning of a secret, its inside, or
neither, from the token's shape, the words and signs next to it and how rich in
digits its document is. It learns from lines in which the fixed patterns find
secrets, without seeing the patterns themselves, and so also finds secrets whose
wording or format they miss. The likeliest tags of a line are decoded by Viterbi,
for all lines of a chunk side by side.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.texts import LOWER_VALUES, running_sums, span_keys, text_chunks, word_spans

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LEAST = {"assign": 8, "access": 16, "hex": 32}
KINDS = ("assign", "access", "hex", "tagged")

FIT_LINES = 3_000
LONGEST_FIT_LINE = 4_000
WORD_BITS = 12
OUTSIDE, BEGIN, INSIDE = range(3)

_BYTES = np.arange(256)
_is = lambda characters: np.isin(_BYTES, np.frombuffer(characters, np.uint8))
_DIGIT, _UPPER = _is(b"0123456789"), _is(bytes(range(65, 91)))
_LOWER, _HEX = _is(bytes(range(97, 123))) | (_BYTES > 127), _is(b"0123456789abcdef")
_TOKEN = _DIGIT | _UPPER | _LOWER | _is(b"+/_.-")
# Per byte, one count in each 16-bit field: digits, capitals, small letters, hexadecimal digits.
_COUNTS = sum((c.astype(np.uint64) << np.uint64(16 * k) for k, c in enumerate((_DIGIT, _UPPER, _LOWER, _HEX))), np.zeros(256, np.uint64))
_SIGN = np.select([_is(b"="), _is(b":"), _is(b"\"'")], [1, 2, 4], 0)
_SIZES = (1 << WORD_BITS, 1 << WORD_BITS, 1 << WORD_BITS, 128, 128, 8, 8)


def features(data: np.ndarray, lines: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token its features (one column each), start, end and line. ``digits``: each line's document's share of digits."""
    starts, ends, line = word_spans(data, lines, _TOKEN)
    if not len(starts):
        return np.zeros((0, len(_SIZES)), np.int64), starts, ends, line
    size = ends - starts
    counted = np.add.reduceat(_COUNTS[data], starts)
    digit, upper, lower, hexadecimal = (((counted >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64) for k in range(4))
    level = np.minimum(np.log2(size).astype(np.int64), 7)
    word = (span_keys(running_sums(LOWER_VALUES[data]), starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    word[(digit > 0) | (size > 16)] = 0
    before, after = np.roll(word, 1), np.roll(word, -1)
    before[np.diff(line, prepend=-1) != 0] = 0
    after[np.diff(line, append=-1) != 0] = 0
    signs = np.append(0, np.cumsum(_SIGN[data] == 1)), np.append(0, np.cumsum(_SIGN[data] == 2)), np.append(0, np.cumsum(_SIGN[data] == 4))
    gap = np.maximum(np.append(0, ends[:-1]), lines[line])
    sign = sum(((s[starts] > s[gap]).astype(np.int64) << k for k, s in enumerate(signs)), np.zeros(len(starts), np.int64))
    shape = level * 16 + (digit > 0) + 2 * (upper > 0) + 4 * (lower > 0) + 8 * (digit + upper + lower < size)
    blend = np.minimum(8 * digit // size, 7) * 16 + (hexadecimal == size) + 2 * (size >= 8) + 4 * (size >= 16) + 8 * (upper > 1)
    file = np.minimum((digits[line] * 100).astype(np.int64), 7)
    return np.stack([word, before, after, shape, blend, sign, file], 1), starts, ends, line


class Chains:
    """Lines of tokens, visited position by position, longest lines first."""

    def __init__(self, line: np.ndarray):
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        size = np.diff(np.append(self.first, len(line)))
        order = np.argsort(-size, kind="stable")
        self.first, self.size = self.first[order], size[order]
        self.active = np.searchsorted(-self.size, -np.arange(self.size[0] if len(size) else 0), "left")

    def steps(self) -> Iterator[np.ndarray]:
        """Tokens at position 0, 1, ... of all lines that long."""
        for t, n in enumerate(self.active):
            yield self.first[:n] + t


@dataclass(frozen=True)
class Field:
    """Weights of every feature value for each tag, and of each tag after another."""

    weights: list[np.ndarray]
    moves: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        return sum((w[found[:, k]] for k, w in enumerate(self.weights)), np.zeros((len(found), 3)))

    def decode(self, found: np.ndarray, line: np.ndarray) -> np.ndarray:
        """The likeliest tags of each line (Viterbi)."""
        scores, chains = self.scores(found), Chains(line)
        back, tags = np.zeros((len(found), 3), np.int8), np.zeros(len(found), np.int8)
        total = np.zeros((0, 3))
        for t, at in enumerate(chains.steps()):
            if t:
                ways = total[: len(at), :, None] + self.moves
                back[at] = ways.argmax(1)
                scores[at] += ways.max(1)
            total = scores[at]
        last = chains.first + chains.size - 1
        tags[last] = scores[last].argmax(1)
        for t in range(len(chains.active) - 1, 0, -1):
            at = chains.first[: chains.active[t]] + t
            tags[at - 1] = back[at, tags[at]]
        return tags

    def marginals(self, found: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token's tags, and the expected number of each move (forward-backward)."""
        odds, moves, chains = np.exp(np.clip(self.scores(found), -30, 30)), np.exp(self.moves), Chains(line)
        forward, backward, expected = np.zeros_like(odds), np.ones_like(odds), np.zeros((3, 3))
        for t, at in enumerate(chains.steps()):
            forward[at] = odds[at] * (forward[at - 1] @ moves) if t else odds[at]
            forward[at] /= forward[at].sum(1, keepdims=True)
        for t in range(len(chains.active) - 1, 0, -1):
            at = chains.first[: chains.active[t]] + t
            ahead = odds[at] * backward[at]
            pairs = forward[at - 1][:, :, None] * moves * ahead[:, None, :]
            expected += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
            backward[at - 1] = ahead @ moves.T
            backward[at - 1] /= backward[at - 1].sum(1, keepdims=True)
        both = forward * backward
        return both / both.sum(1, keepdims=True), expected


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find in a text, in characters."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    return found + [(m.start(), 2, m.end()) for m in re.finditer(rf"[0-9a-f]{{{LEAST['hex']},}}", text)]


def fit(docs: DataFrame, most: int = FIT_LINES, steps: int = 40) -> Field | None:
    """Learn from at most ``most`` lines with a pattern and as many without, drawn by a hash of id and line.

    Without any line that holds a pattern there is nothing to learn and no field.
    """
    text = F.coalesce("text", F.lit(""))
    share = F.length(F.regexp_replace(text, "[^0-9]+", "")) / F.greatest(F.octet_length(text), F.lit(1))
    lowered = F.lower(text)
    named = reduce(or_, (F.contains(lowered, F.lit(w)) for w in ("password", "passwd", "secret", "token", "apikey", "api_key", "akia")))
    hint = named | text.rlike("[0-9a-f]{32}")
    lines = docs.where(hint).select("doc_id", share.alias("digits"), F.explode(F.split(text, "\n")).alias("line")).where(F.length("line") <= LONGEST_FIT_LINE)
    drawn = lines.withColumn("_held", F.col("line").rlike(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"))
    key = F.xxhash64("doc_id", "line")
    # A line that names a secret without matching a pattern may hold one, so it is no example of either kind.
    plain = ~F.lower("line").rlike("password|passwd|secret|token|api_?key|akia") & ~F.col("_held")
    rows = [r for kind in (F.col("_held"), plain) for r in drawn.where(kind).orderBy(key).limit(most).collect()]
    texts = [r["line"] for r in rows]
    coded = [t.encode() for t in texts]
    found, starts, _, line = features(np.frombuffer(b"".join(coded), np.uint8), np.cumsum([0, *map(len, coded)]), np.array([r["digits"] for r in rows]))
    tags, bases = np.zeros(len(found), np.int8), np.cumsum([0, *map(len, coded)])
    for i, text_line in enumerate(texts):
        for start, kind, end in patterns(text_line):
            if kind == 0:
                start = ASSIGN.match(text_line, start).start(2)
            a, b = (bases[i] + len(text_line[:x].encode()) for x in (start, end))
            inside = np.arange(*np.searchsorted(starts, (a, b)))
            tags[inside] = INSIDE
            tags[inside[:1]] = BEGIN
    if not tags.any():
        return None
    truth = np.eye(3)[tags]
    same = line[1:] == line[:-1]
    moved = np.bincount(tags[:-1][same] * 3 + tags[1:][same], minlength=9).reshape(3, 3)
    weights, moves = [np.zeros((n, 3)) for n in _SIZES], np.zeros((3, 3))
    squares = [np.full((n, 3), 1e-6) for n in (*_SIZES, 3)]
    for _ in range(steps):
        field = Field(weights, moves)
        likely, expected = field.marginals(found, line)
        pull = truth - likely
        slopes = [np.stack([np.bincount(found[:, k], pull[:, s], n) for s in range(3)], 1) - 0.05 * w for k, (n, w) in enumerate(zip(_SIZES, weights))]
        slopes.append(moved - expected - 0.05 * moves)
        squares = [q + s**2 for q, s in zip(squares, slopes)]
        *weights, moves = (w + 0.5 * s / np.sqrt(q) for w, s, q in zip((*weights, moves), slopes, squares))
    return Field([w.astype(np.float32) for w in weights], moves)


def _tagged(field: Field, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Spans (in bytes, within its text) that the field tags, by document."""
    breaks = np.flatnonzero(data == 10) + 1
    lines = np.unique(np.concatenate([offsets, breaks]))
    owner = np.searchsorted(offsets, lines[:-1], "right") - 1
    counted = np.append(0, np.cumsum(_DIGIT[data]))
    share = (counted[offsets[1:]] - counted[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
    found, starts, ends, line = features(data, lines, share[owner])
    tags = field.decode(found, line)
    spans: dict[int, list[tuple[int, int]]] = {}
    last = -2
    for i in np.flatnonzero(tags):
        doc = int(owner[line[i]])
        base = offsets[doc]
        if tags[i] == INSIDE and last == i - 1 and line[i] == line[last]:
            spans[doc][-1] = (spans[doc][-1][0], int(ends[i] - base))
        else:
            spans.setdefault(doc, []).append((int(starts[i] - base), int(ends[i] - base)))
        last = i
    return spans


def _scan(field: Field | None):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        for rows, data, offsets in text_chunks(batches):
            tagged = _tagged(field, data, offsets) if field and len(data) else {}
            result = []
            for i, (doc, text) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("text"))):
                text = text.as_py() or ""
                base = patterns(text)
                coded = data[offsets[i] : offsets[i + 1]]
                more = [tuple(int(((coded[:x] & 0xC0) != 0x80).sum()) for x in span) for span in tagged.get(i, ())]
                more = [(a, 3, b) for a, b in more if not any(a < end and start < b for start, _, end in base)]
                kinds = [kind for _, kind, _ in base]
                result.append((doc, *(kinds.count(k) for k in range(3)), hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + more)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*result), kinds)], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan


def find_secrets(docs: DataFrame, field: Field | None) -> DataFrame:
    """Secrets in each whole text: counts by pattern, a digest of their places, and all spans.

    ``spans`` lists kind:start:end in characters; ``tagged`` ones were found by
    the field alone. Null and empty texts hold none; repeated rows get a row each.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(_scan(field), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_secrets(docs, fit(docs))
