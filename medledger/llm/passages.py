"""Removing passages that occur more than once in a corpus.

Word k-mers are the edges of a De Bruijn graph. Of every window of the length
that counts as a repeat, only the edge with the smallest hash is kept, so equal
windows keep equal edges. Occurrences of an edge with equal surroundings are a
nonbranching path: a join compacts them into one entry, and all their windows
are known to repeat. Where copies of an edge differ around it, the path
branches, and the windows of one occurrence per branch are compared by their
full content. The coordinates of all repeated windows then mark the words to
remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.rows import ROW, numbered
from medledger.llm.words import Words, slices
from medledger.session import cut_lineage

_PLACE = 26


def edges(words: Words, window: int, k: int) -> tuple[np.ndarray, ...]:
    """The kept edges of a slice: edge hash, hash of its surroundings, text, first window, number of windows.

    The windows that keep an edge follow one another; its surroundings are all
    words of these windows.
    """
    n, part = len(words.hashes), words.scanner()
    none = np.zeros(0, np.int64)
    if n < window:
        return none, none, none, none, none
    at = np.arange(n - k + 1)
    mask = np.uint64((1 << _PLACE) - 1)
    least = (part(at, at + k) & ~mask) | (at.astype(np.uint64) & mask)  # of equal edges, the first
    span, done = window - k + 1, 1
    while done < span:
        shift = min(done, span - done)
        least, done = np.minimum(least[:-shift], least[shift:]), done + shift
    start, owner = np.arange(n - window + 1), words.owner()
    place = start + ((least - start.astype(np.uint64)) & mask).astype(np.int64)
    inside = owner[start] == owner[start + window - 1]
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    around = part(first, ends + window - 1) + (place[first] - first).astype(np.uint64)
    return part(place[first], place[first] + k).view(np.int64), around.view(np.int64), owner[first], first - words.first[owner[first]], ends - first


def _occurrences(docs: DataFrame, window: int, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, words in slices(batch.column(1)):
                edge, around, text, first, count = edges(words, window, k)
                yield pa.record_batch([pa.array(edge), pa.array(around), batch.column(0).slice(at, end - at).take(pa.array(text)), pa.array(first, pa.int32()), pa.array(count, pa.int32())],
                                      ["edge", "around", "doc_id", "first", "windows"])

    return docs.mapInArrow(run, "edge long, around long, doc_id long, first int, windows int")


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers `first[i]` to `first[i] + counts[i] - 1`."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """(`window`, `doc_id`, `first`) for the windows in `ranges` of (`doc_id`, `text`, `ranges`)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(2)
            for at, end, words in slices(batch.column(1)):
                some = ranges.slice(at, end - at)
                text, pair = np.repeat(np.arange(end - at), some.value_lengths().to_numpy()), some.flatten()
                first, counts = pair.field(0).to_numpy().astype(np.int64), pair.field(1).to_numpy().astype(np.int64)
                start, text = _spread(first, counts), np.repeat(text, counts)
                where = start + words.first[text]
                yield pa.record_batch([pa.array(words.scanner()(where, where + window).view(np.int64)), batch.column(0).slice(at, end - at).take(pa.array(text)), pa.array(start, pa.int32())],
                                      ["window", "doc_id", "first"])

    return docs.select("doc_id", "text", "ranges").mapInArrow(run, "window long, doc_id long, first int")


def repeated_windows(docs: DataFrame, window: int, k: int) -> DataFrame:
    """Ranges of windows of (`doc_id`, `text`) whose words also start elsewhere: `doc_id`, `first`, `windows`."""
    found = _occurrences(docs, window, k)
    # Stored, so that the join is the only use of its shuffle and a very frequent edge can be split.
    repeated = cut_lineage(found.groupBy("edge").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("edge"), "passage-repeats")
    found = cut_lineage(found.join(repeated, "edge"), "passage-edges")
    paths = cut_lineage(found.groupBy("edge", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "windows")).alias("one")), "passage-paths")
    sure = found.join(paths.where("n > 1").select("edge", "around"), ["edge", "around"]).select("doc_id", "first", "windows")

    branching = paths.groupBy("edge").agg(F.count(F.lit(1)).alias("branches")).where("branches > 1").select("edge")
    ranges = paths.join(branching, "edge").select("one.*").groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("ranges"))
    compared = cut_lineage(_windows(docs.join(ranges, "doc_id"), window), "passage-windows")
    twice = compared.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return sure.unionAll(compared.join(twice, "window").select("doc_id", "first", F.lit(1).alias("windows")))


def _mask(n: int, ranges: list[dict], window: int) -> np.ndarray:
    """Which of `n` words no window covers."""
    first = np.array([r["first"] for r in ranges])
    change = np.bincount(first, minlength=n + 1) - np.bincount(first + [r["windows"] + window - 1 for r in ranges], minlength=n + 1)
    return np.cumsum(change[:n]) == 0


def remove_repeats(docs: DataFrame, window: int = 35, k: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every word covered by a run of `window` words that occurs elsewhere, in this document or another.

    Windows are judged on the input: all copies of a passage go, the first
    included. Returns one row per row of `docs`: `doc_id`, `n_words`,
    `n_removed` and `text`, the kept words joined by single spaces. Null and
    empty texts have no words. Rows count each on its own, also without an id or
    with one that others have too.
    """
    docs = numbered(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")), id_col="id")
    docs = docs.select("id", F.col(ROW).alias("doc_id"), "text")
    ranges = repeated_windows(docs.select("doc_id", "text"), window, k).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if found.is_valid:
                    keep = _mask(len(words), found.as_py(), window)
                    words = [w for w, k in zip(words, keep.tolist()) if k]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(ranges, "doc_id", "left").select("id", "text", "ranges").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
