"""SentencePiece encoding and decoding in batches, with numpy.

Texts fall into words at the piece vocabulary's word marks. New words of equal
length advance together through a Viterbi lattice: hashes of all substrings
probe the sorted hashes of the pieces, and the best last piece
of every prefix is stored with the way back. For a byte-pair vocabulary the
best path is the one that the merges would take. A prefix has exactly one last
piece whose boundary no merge crosses, so a step scores 1 if the boundary
holds and 0 if not, and a word leaves the search of a prefix at its maximum. The result equals that of the SentencePiece library.
Words are encoded once and remembered in a table of bounded size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.words import mix

MARK = "▁"
REMEMBERED_WORDS = 500_000
_CHARS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merge_path(text: str, time: dict[str, int]) -> list[tuple[str, str]]:
    """The merges (left, right) that build up a short text, earliest first."""
    parts, done = list(text), []
    while True:
        ways = [(time[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in time]
        if not ways:
            return done
        i = min(ways)[1]
        done.append((parts[i], parts[i + 1]))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs `values[starts[i]:starts[i] + sizes[i]]`, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Vocabulary:
    """A byte-pair SentencePiece model as arrays, for encoding and decoding many words at once."""

    def __init__(self, model: bytes):
        import sentencepiece

        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(m.vocab_size())
        special = [m.is_unknown(i) or m.is_control(i) or m.is_unused(i) for i in ids]
        spelled = {i: m.id_to_piece(i) for i in ids if not special[i] and not m.is_byte(i)}
        self.size = m.vocab_size()
        self.byte_ids = np.array([m.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if self.byte_ids.min() <= 0 or m.encode("a  b", out_type=str)[0][0] != MARK or any(MARK in p.lstrip(MARK) for p in spelled.values()):
            raise ValueError("only byte-pair models with byte fallback, a leading space and word-initial marks are supported")
        time = {p: int(-m.get_score(i)) for i, p in spelled.items() if len(p) > 1}
        ways = {p: w for p in time if (w := merge_path(p, time)) and w[-1][0] + w[-1][1] == p}  # others can never arise
        number = {p: i for i, p in spelled.items() if len(p) == 1 or p in ways}
        #: When a piece arises (-1: from the start), and its last merge.
        self.time = np.full(self.size + 1, -1)
        self.left, self.right = np.arange(self.size + 1), np.arange(self.size + 1)
        joins = []
        for p, w in ways.items():
            i = number[p]
            self.time[i], self.left[i], self.right[i] = time[p], number[w[-1][0]], number[w[-1][1]]
            joins += [(number[p[:k]] * (self.size + 1) + number[p[k:]], time[p]) for k in range(1, len(p)) if p[:k] in number and p[k:] in number]
        self.joins, self.join_times = np.array(sorted(joins), np.int64).reshape(-1, 2).T.copy()
        self.longest = max(map(len, number))
        keys = [int(self._hash(np.array([[ord(c)] for c in p]))(0, len(p), [0])[0]) for p in number]
        order = np.argsort(np.array(keys, np.uint64))
        self.keys, self.values = np.array(keys, np.uint64)[order], np.array(list(number.values()))[order]
        #: Whether any piece has these low hash bits; spares most searches.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys & np.uint64(len(self.seen) - 1)] = True
        text = [b""] * self.size
        for i, p in spelled.items():
            text[i] = p.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            text[i] = bytes([b])
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_start = np.cumsum([0, *map(len, text)])
        #: Control characters that no piece holds stand alone, so words also end there.
        alone = "".join(re.escape(chr(c)) for c in range(32) if not any(chr(c) in p for p in number))
        self.words = re.compile(f"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")

    @staticmethod
    def _hash(chars: np.ndarray):
        """A function hashing the characters i to j of some words; `chars` has a column per word."""
        powers = np.multiply.accumulate(np.full(len(chars) + 1, _BASE, np.uint64))
        inverse = np.multiply.accumulate(np.full(len(chars) + 1, pow(int(_BASE), -1, 1 << 64), np.uint64))
        sums = np.zeros((len(chars) + 1, chars.shape[1]), np.uint64)
        np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * powers[:-1, None], axis=0, out=sums[1:])
        return lambda i, j, rows: mix((sums[j, rows] - sums[i, rows]) * inverse[i] + np.uint64(j - i))

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the boundary between the neighbouring pieces `a` and `b` is never merged away.

        Walks back through the merges that made both pieces, latest first. The
        pieces that meet at the boundary in between must not have merged before
        the next of those merges; of equal merges, the leftmost comes first.
        """
        result = np.ones(len(a), bool)
        at, until = np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max)
        while len(at):
            key = a * (self.size + 1) + b
            i = np.minimum(np.searchsorted(self.joins, key), len(self.joins) - 1)
            crossed = (self.joins[i] == key) & (self.join_times[i] < until)
            result[at[crossed]] = False
            go = ~crossed & (np.maximum(self.time[a], self.time[b]) >= 0)
            at, a, b = at[go], a[go], b[go]
            first = self.time[a] > self.time[b]
            until = np.where(first, self.time[a], self.time[b] + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return result

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words in a row, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        found = []
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
            step = max(1, _CHARS // int(lengths[group[0]] + 1))
            found += [self._equal([words[i] for i in group[k : k + step]]) for k in range(0, len(group), step)]
        if not found:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        flat, sizes = map(np.concatenate, zip(*found))
        counts = np.empty(len(words), np.int64)
        counts[order] = sizes
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(sizes) - sizes
        return gather(flat, starts, counts), counts

    def _equal(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """`encode_words` for words of one length."""
        n, size = len(words), len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, size).T
        part = self._hash(chars)
        last, width = np.full((size + 1, n), self.size), np.zeros((size + 1, n), np.int64)
        for j in range(1, size + 1):
            open_rows = np.arange(n)  # whose prefix of j characters has no last piece yet
            for i in range(j - 1, max(0, j - self.longest) - 1, -1):
                h = part(i, j, open_rows)
                maybe = np.flatnonzero(self.seen[h & np.uint64(len(self.seen) - 1)])
                at = np.minimum(np.searchsorted(self.keys, h[maybe]), len(self.keys) - 1)
                piece = np.full(len(h), self.size if i == j - 1 else -1)
                found = self.keys[at] == h[maybe]
                piece[maybe[found]] = self.values[at[found]]
                best = piece >= 0
                if i:
                    best[best] = self.holds(last[i, open_rows[best]], piece[best])
                last[j, open_rows[best]], width[j, open_rows[best]] = piece[best], j - i
                open_rows = open_rows[~best]
                if not len(open_rows):
                    break
        ids, at, row, used = np.full((n, size), -1), np.full(n, size), np.arange(n), 0
        while len(row):
            used += 1
            piece = last[at, row]
            ids[row, size - used] = np.where(piece == self.size, -2 - chars[at - 1, row].astype(np.int64), piece)
            at = at - width[at, row]
            row, at = row[at > 0], at[at > 0]
        flat, counts = ids[ids != -1], (ids != -1).sum(1)
        if (flat < -1).any():  # characters that no piece holds
            spelled = [[x] if x >= 0 else self.byte_ids[list(chr(-2 - x).encode("utf-8", "replace"))] for x in flat.tolist()]
            sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
            counts = np.add.reduceat(sizes, np.cumsum(counts) - counts)
            flat = np.fromiter(chain.from_iterable(spelled), np.int64, int(sizes.sum()))
        return flat.astype(np.int32), counts

    def encoder(self):
        """A function from texts to (ids of all texts in a row, number of ids of each text)."""
        index: dict[str, int] = {}
        known, starts, sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            nonlocal known, starts, sizes
            words = [self.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
            if len(index) > REMEMBERED_WORDS:
                index.clear()
                known, starts, sizes = known[:0], starts[:0], sizes[:0]
            new = list(set(chain.from_iterable(words)).difference(index))
            if new:
                index.update(zip(new, range(len(index), len(index) + len(new))))
                flat, counts = self.encode_words(new)
                starts = np.concatenate((starts, np.cumsum(counts) - counts + len(known)))
                known, sizes = np.concatenate((known, flat)), np.concatenate((sizes, counts))
            per_text = np.fromiter(map(len, words), np.int64, len(words))
            at = np.fromiter(map(index.__getitem__, chain.from_iterable(words)), np.int64, int(per_text.sum()))
            ends = np.concatenate(([0], np.cumsum(sizes[at])))
            return gather(known, starts[at], sizes[at]), np.diff(ends[np.concatenate(([0], np.cumsum(per_text)))])

        return encode

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The texts of the id lists `ids[first[i]:first[i + 1]]`; ids outside the vocabulary are an error."""
        sizes = np.diff(self.text_start)[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        data, cut = gather(self.text, self.text_start[ids], sizes).tobytes(), ends[first]
        return [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(cut, cut[1:])]


@lru_cache(maxsize=2)
def load(model: str) -> Vocabulary:
    with open(model, "rb") as f:
        return Vocabulary(f.read())


def _vocabulary(df: DataFrame, model: str | None):
    """The arrays of the model file, made once by the driver and sent to the executors (a few MB)."""
    return df.sparkSession.sparkContext.broadcast(load(model or default_model()))


def _runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows whose sizes add up to about `limit`, one row at least."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield at, end
        at = end


def _added(df: DataFrame, name: str, kind: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), f"{name} {kind}"])


def encode(docs: DataFrame, model: str | None = None, text_col: str = "text", pieces_col: str = "pieces") -> DataFrame:
    """Adds `pieces`, the piece ids of each text, as SentencePiece gives them.

    Null and empty texts have no pieces. Characters outside the vocabulary
    become one piece per UTF-8 byte. An earlier column `pieces` is replaced.
    """
    docs = docs.drop(pieces_col)
    vocabulary = _vocabulary(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
            for at, end in _runs(sizes, 4 << 20):
                ids, counts = encoder([t or "" for t in texts.slice(at, end - at).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, end - at).columns, lists], [*batch.schema.names, pieces_col])

    return docs.mapInArrow(run, _added(docs, pieces_col, "array<int>"))


def decode(encoded: DataFrame, model: str | None = None, pieces_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """Adds `decoded`, the text of each list of piece ids; null and empty lists give an empty text.

    The text equals the encoded one, except that the word mark U+2581 in a
    text comes back as a space. An earlier column `decoded` is replaced.
    """
    encoded = encoded.drop(text_col)
    vocabulary = _vocabulary(encoded, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(pieces_col))
            counts = lists.value_lengths().fill_null(0).to_numpy()
            for at, end in _runs(counts, 1 << 20):
                ids = lists.slice(at, end - at).flatten().to_numpy()
                texts = vocabulary.value.decode(ids, np.concatenate(([0], np.cumsum(counts[at:end]))))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, end - at).columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return encoded.mapInArrow(run, _added(encoded, text_col, "string"))
