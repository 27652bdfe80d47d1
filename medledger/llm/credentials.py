"""Finds passwords, keys and tokens in texts: by known patterns, and by what surrounds them.

Three patterns find the well-known forms. They also mark the examples from which
a linear-chain conditional random field learns to tag tokens as the begin or
inside of a secret or as outside, by their shape, the words and marks around them
and how much the file looks like code. The best tags of a chain are found by the
Viterbi algorithm. The field finds secrets whose form no pattern covers.

Every token of a text is tagged, short ones and plain words too, and a text is one
chain from its first token to its last. The field learns from short parts of texts.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.session import cut_lineage

KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")  # a text without any has no assignment
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"""([A-Za-z0-9+/_.-]+(?:={1,2}(?![A-Za-z0-9+/_.="'-]))?)""")  # padding, but not the mark before a value
_DIGIT, _WORD, _REPEAT = re.compile(r"[0-9]"), re.compile(r"[^\W\d_]+"), re.compile(r"(.)\1+")
_SHAPE = {**{c: "a" for c in range(97, 123)}, **{c: "A" for c in range(65, 91)}, **{c: "9" for c in range(48, 58)}}
BEGIN, INSIDE, OUTSIDE = range(3)
FEATURES, AROUND, NEVER = 1 << 12, 4, -1e4
#: Characters of the texts that are tagged together; a longer text is tagged alone.
TAGGED_CHARACTERS = 1 << 21
#: Parts of texts with known secrets that a batch of rows offers as examples, as many without, and the tokens on each side of their middle.
OFFERED, BESIDE = 200, 6

Span = tuple[int, int, int]  # start, number of the kind, end


def known_secrets(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """The spans that patterns find, by start and kind, and where the secrets themselves lie in them."""
    lower = text.lower()
    assigned = [m for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if any(name in lower for name in _NAMES) else []
    others = [(m.start(), kind, m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    spans = sorted([(m.start(), 0, m.end()) for m in assigned] + others)
    return spans, sorted([m.span(2) for m in assigned] + [(start, end) for start, _, end in others])


def _numbers(*names: str) -> tuple[int, ...]:
    return tuple(crc32(name.encode("utf-8", "replace")) % FEATURES for name in names)


@lru_cache(1 << 16)
def _shaped(start: str, kinds: frozenset[str], runs: int, length: int, distinct: int) -> tuple[int, ...]:
    return _numbers(f"shape {start}", f"kinds {''.join(sorted(kinds))}", f"runs {runs}", f"length {length}", f"distinct {distinct}", "any")


@lru_cache(1 << 10)
def _plain(length: int, distinct: int) -> tuple[int, ...]:
    """What `_shaped` gives for a token of small letters only."""
    return _shaped("a", frozenset("a"), 1, length, distinct)


def _form(token: str) -> tuple[int, ...]:
    """Features of a token itself, which many tokens have in common."""
    if token.isalpha() and token.islower():
        return _plain(len(token).bit_length(), 8 * len(set(token)) // len(token))
    shape = _REPEAT.sub(r"\1", token.translate(_SHAPE))
    return _shaped(shape[:8], frozenset(shape), len(shape).bit_length(), len(token).bit_length(), 8 * len(set(token)) // len(token))


_WORD_START, _EARLIER_START = crc32(b"word "), crc32(b"earlier ")


@lru_cache(1 << 16)
def _word(token: str) -> tuple[int, ...]:
    """Features that a token gives to the next one and to the one after that."""
    lower = token.lower()
    word = (lower if lower.isalpha() else (_WORD.findall(lower) or [""])[-1]).encode()
    return crc32(word, _WORD_START) % FEATURES, crc32(word, _EARLIER_START) % FEATURES


@lru_cache(1 << 16)
def _gap(gap: str) -> tuple[int, ...]:
    """Features that what lies between two tokens gives to the later and the earlier one."""
    return _numbers(f"mark {''.join(c for c in gap[-4:] if not c.isalnum())}", f"next {gap[:1]}")


def _looked_up(strings: list[str], *features: Callable[[str], tuple[int, ...]]) -> list[np.ndarray]:
    """The features of every string, by each function; each different string is looked at once, and long ones are not remembered."""
    places: dict[str, int] = defaultdict(count().__next__)
    at = np.fromiter(map(places.__getitem__, strings), np.int64, len(strings))
    found = ((f(x) if len(x) <= 64 else getattr(f, "__wrapped__", f)(x) for x in places) for f in features)
    return [np.fromiter(chain.from_iterable(rows), np.int32).reshape(len(places), -1)[at] for rows in found]


@dataclass(frozen=True)
class Tokens:
    """All tokens of some texts: where they stand, how many each text has, and their features."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    features: np.ndarray


def tokens(texts: list[str]) -> Tokens:
    places, strings, gaps, files, counts = [np.zeros(0, np.int64)], [], [], [], []
    for text in texts:
        parts = _TOKEN.split(text)
        places.append(np.cumsum([len(x) for x in parts])[:-1])
        strings += parts[1::2]
        gaps += parts[::2]
        counts.append(len(parts) // 2)
        code = sum(map(text.count, "={};"))
        files.append(_numbers(f"code {(1000 * code // max(1, len(text))).bit_length()}", f"size {len(text).bit_length() // 3}"))
    counts, places = np.array(counts, np.int64), np.concatenate(places)
    if not strings:
        return Tokens(places, places, counts, np.zeros((0, AROUND + 8), np.int32))
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]  # of a token in its text
    (words, forms), (between,) = _looked_up(strings, _word, _form), _looked_up(gaps, _gap)
    none = _word("")
    gap = np.arange(len(text)) + text  # a text has one gap more than tokens
    around = [np.where(place > 0, np.roll(words[:, 0], 1), none[0]), np.where(place > 1, np.roll(words[:, 1], 2), none[1]), between[gap, 0], between[gap + 1, 1]]
    return Tokens(places[::2], places[1::2], counts, np.vstack([*around, forms.T, np.array(files, np.int32)[text].T]).T)  # each feature's numbers lie together


def _labels(found: Tokens, secrets: list[tuple[int, int]]) -> np.ndarray:
    """The tags of the tokens of one text if its secrets are those given, by start."""
    labels = np.full(len(found.starts), OUTSIDE)
    if secrets and len(labels):
        starts, ends = np.array(secrets).T
        at = np.searchsorted(np.maximum.accumulate(ends), found.starts, "right")
        hit = np.where((at < len(starts)) & (starts[np.minimum(at, len(starts) - 1)] < found.ends), at, -1)
        labels[hit >= 0] = BEGIN
        labels[1:][(hit[1:] >= 0) & (hit[1:] == hit[:-1])] = INSIDE
    return labels


def example(text: str, secrets: list[tuple[int, int]]) -> list[dict]:
    """The part of a text around a known secret, or else around a token with a digit or any: position, label and features."""
    found = tokens([text])
    labels = _labels(found, secrets)
    middle = np.flatnonzero(labels == BEGIN)
    if not len(middle):
        middle = np.array([i for i, (a, b) in enumerate(zip(found.starts, found.ends)) if _DIGIT.search(text, a, b)] or range(len(labels)), np.int64)
    if not len(middle):
        return []
    middle = int(middle[crc32(text.encode("utf-8", "replace")) % len(middle)])
    part = range(max(0, middle - BESIDE), min(len(labels), middle + BESIDE + 1))
    chain = [{"start": int(found.starts[i]), "end": int(found.ends[i]), "label": int(labels[i]), "features": found.features[i].tolist()} for i in part]
    if chain[0]["label"] == INSIDE:  # its begin is not in this part
        chain = chain[next((i for i, t in enumerate(chain) if t["label"] != INSIDE), len(chain)):]
    return chain


class Layout:
    """Tokens of many chains in one array, and which of them come first, second, and so on."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        counts = [int((lengths > step).sum()) for step in range(int(lengths.max(initial=0)))]
        self.steps = [starts[:n] + step for step, n in enumerate(counts)]


@dataclass(frozen=True)
class Field:
    """A linear-chain conditional random field over the tags begin, inside and outside."""

    weights: np.ndarray  # feature, tag
    moves: np.ndarray  # tag, next tag

    def scores(self, features: np.ndarray, layout: Layout) -> np.ndarray:
        scores = sum(self.weights.take(column, 0) for column in features.T)
        if layout.steps:
            scores[layout.steps[0], INSIDE] = NEVER  # a chain cannot start inside a secret
        return scores

    def tag(self, features: np.ndarray, layout: Layout) -> np.ndarray:
        """The best tags of all chains together, one step of every chain at a time."""
        scores = self.scores(features, layout)
        tags = np.zeros(len(scores), np.int64)
        if not layout.steps:
            return tags
        order, sizes = np.concatenate(layout.steps), np.array([len(step) for step in layout.steps])
        best, bounds = scores[order], [0, *np.cumsum(sizes).tolist()]  # the tokens of a step lie together
        steps = list(zip(bounds, bounds[1:], bounds[2:]))
        for last, now, end in steps:
            best[now:end] += np.maximum.reduce(best[last:last + end - now, :, None] + self.moves, 1)
        rows = np.arange(len(order))
        before = rows[bounds[1]:] - np.repeat(sizes[:-1], sizes[1:])
        back = np.concatenate((np.zeros((bounds[1], 3), np.int64), (best[before, :, None] + self.moves).argmax(1))).ravel()
        chosen, rows = best.argmax(1), 3 * rows  # right for the last token of a chain
        for last, now, end in reversed(steps):
            chosen[last:last + end - now] = back.take(rows[now:end] + chosen[now:end])
        tags[order] = chosen
        return tags


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit(examples: list[list[tuple[int, list[int]]]], rounds: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> Field:
    """Learns a field from chains of (label, features) by the gradient of their likelihood, with a penalty on large weights."""
    moves = np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = NEVER
    field = Field(np.zeros((FEATURES, 3)), moves)
    if not examples:
        field.weights[:, OUTSIDE] = 1.0  # nothing to learn from: nothing is tagged
        return field
    layout = Layout(np.array([len(c) for c in examples]))
    labels, features = (np.array([t[i] for c in examples for t in c]) for i in (0, 1))
    given = np.eye(3)[labels]
    steps, allowed = layout.steps, moves == 0
    pairs = sum((given[a[:len(b)]].T @ given[b] for a, b in zip(steps, steps[1:])), np.zeros((3, 3)))
    parts, momentum, square = [field.weights, field.moves], [0.0, 0.0], [0.0, 0.0]
    for turn in range(1, rounds + 1):
        scores = field.scores(features, layout)
        ahead, behind = scores.copy(), np.zeros(scores.shape)
        for a, b in zip(steps, steps[1:]):
            ahead[b] += _sum_exp(ahead[a[:len(b)], :, None] + field.moves, 1)
        for a, b in reversed(list(zip(steps, steps[1:]))):
            behind[a[:len(b)]] = _sum_exp(field.moves + (scores[b] + behind[b])[:, None, :], 2)
        share = np.exp(ahead + behind - _sum_exp(ahead + behind, 1)[:, None])
        expected = np.zeros((3, 3))
        for a, b in zip(steps, steps[1:]):
            both = ahead[a[:len(b)], :, None] + field.moves + (scores[b] + behind[b])[:, None, :]
            expected += np.exp(both - _sum_exp(both.reshape(len(b), 9), 1)[:, None, None]).sum(0)
        off = np.repeat(given - share, features.shape[1], 0)
        slope = np.column_stack([np.bincount(features.ravel(), off[:, tag], FEATURES) for tag in range(3)])
        for i, gradient in enumerate((slope, (pairs - expected) * allowed)):
            gradient = gradient / len(examples) - penalty * parts[i] * (1 if i == 0 else allowed)
            momentum[i] = 0.9 * momentum[i] + 0.1 * gradient
            square[i] = 0.99 * square[i] + 0.01 * gradient ** 2
            parts[i] += rate * (momentum[i] / (1 - 0.9 ** turn)) / (np.sqrt(square[i] / (1 - 0.99 ** turn)) + 1e-8)
    return field


_SPANS = "array<struct<start int, kind int, end int>>"
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_LINKS = pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.int32()), ("features", pa.list_(pa.int32()))])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        drawn = ([], [])  # texts without and with known secrets: those with the smallest digests
        for row, text in enumerate(batch.column(1)):
            text = text.as_py() or ""
            secrets = known_secrets(text)[1]
            part = drawn[bool(secrets)]
            digest = -crc32(text[:4096].encode("utf-8", "replace"))
            if len(part) < OFFERED:
                heapq.heappush(part, (digest, row, secrets))
            elif digest > part[0][0]:
                heapq.heapreplace(part, (digest, row, secrets))
        rows = [(row, example(batch.column(1)[row].as_py() or "", secrets)) for part in drawn for _, row, secrets in part]
        yield pa.record_batch([batch.column(0).take(pa.array([row for row, _ in rows], pa.int64())), pa.array([[chain] if chain else [] for _, chain in rows], _LINKS)], ["doc_id", "chains"])


def _merged(known: list[Span], tagged: list[list[int]]) -> list[dict]:
    """Known spans and the tagged ones that touch none of them, by start and kind."""
    starts, ends = (np.array([s[i] for s in known], int) for i in (0, 2))
    reach = np.maximum.accumulate(ends)  # the furthest end of all spans up to each
    before = [int(np.searchsorted(starts, end)) for _, end in tagged]
    spans = [*known, *[(start, 3, end) for (start, end), n in zip(tagged, before) if not n or reach[n - 1] <= start]]
    return [{"start": start, "kind": kind, "end": end} for start, kind, end in sorted(spans)]


def _tagged(texts: list[str], field: Field) -> list[list[list[int]]]:
    """Start and end of what the field takes for secrets in each text."""
    found = tokens(texts)
    tags = field.tag(found.features, Layout(found.counts))
    spans: list[list[list[int]]] = [[] for _ in texts]
    some = np.flatnonzero(tags != OUTSIDE)
    owner = np.searchsorted(np.cumsum(found.counts), some, "right")
    for text, tag, start, end in zip(owner.tolist(), tags[some].tolist(), found.starts[some].tolist(), found.ends[some].tolist()):
        if tag == BEGIN:
            spans[text].append([start, end])
        else:
            spans[text][-1][1] = end
    return spans


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Examples to learn from: `doc_id` and `chains` of labelled tokens, of some texts with known secrets and some without."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    links = "array<array<struct<start int, end int, label int, features array<int>>>>"
    return cut_lineage(rows.mapInArrow(_scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, chains {links}"), "secret-candidates")


def learn(rows: DataFrame, max_examples: int = 4000, longest_example: int = 32) -> Field:
    """Fits a field on `candidates`, whose labels are the secrets known by pattern.

    It sees at most `max_examples` chains of up to `longest_example` tokens, half of
    them with known secrets and half without, drawn by a digest of the document.
    Without examples of both the field tags nothing. Each example is seen a second
    time without what stands around its tokens: known secrets all stand in the
    places that the patterns describe, and others are to be found elsewhere.
    """
    usable = rows.select("doc_id", F.explode("chains").alias("chain")).where(F.size("chain") <= longest_example)
    secret = F.exists("chain", lambda t: t["label"] != OUTSIDE)
    drawn = F.xxhash64("doc_id", F.col("chain")[0]["start"])
    examples = [usable.where(c).orderBy(drawn, "chain").limit(max_examples // 2).select("chain").collect() for c in (secret, ~secret)]
    seen = [[(t.label, t.features) for t in r.chain] for part in examples for r in part] if all(examples) else []
    hidden = [crc32(b"hidden") % FEATURES] * AROUND
    return fit(seen + [[(label, hidden + features[AROUND:]) for label, features in chain] for chain in seen])


def find(docs: DataFrame, field: Field | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every whole text: `doc_id` and `spans`, a list of `kind`, `start` and `end`.

    Positions count code points; the end is exclusive. `kind` is `assign`, `access`
    or `hex` for the patterns, whose spans may overlap, and `tagged` for what the
    field adds elsewhere. Spans are ordered by start and kind. Without a `field`
    one is learned from the documents themselves. A null text counts as empty;
    ids may be missing or repeated.
    """
    field = field or learn(candidates(docs, id_col, text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size, first = [], 0, at
                while at < batch.num_rows and size < TAGGED_CHARACTERS:
                    texts.append(batch.column(1)[at].as_py() or "")
                    size, at = size + len(texts[-1]), at + 1
                spans = [_merged(known_secrets(text)[0], tagged) for text, tagged in zip(texts, _tagged(texts, field))]
                yield pa.record_batch([batch.column(0).slice(first, at - first), pa.array(spans, pa.list_(_SPAN))], ["doc_id", "spans"])

    names = F.array(*map(F.lit, KINDS))
    return rows.mapInArrow(tag, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {_SPANS}").select(
        "doc_id", F.transform("spans", lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
