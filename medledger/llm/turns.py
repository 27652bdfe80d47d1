"""Cheapest repair of conversations whose messages were lost, doubled, cut or given the wrong role.

A well-formed conversation is an optional system message followed by pairs of a
user and an assistant message. Each message is kept, given another role or
deleted, and empty messages may be inserted, at the smallest total cost.

The search follows the Four Russians: for each place in the pattern, a cost
vector holds the cheapest way to finish from there. Only a few vectors exist once
their smallest value is taken off, so the step over every block of `BLOCK`
messages is computed beforehand and a conversation is solved by one lookup per
block, from its end to its start. The edits are then read off from the start;
each block is expanded backward from the vector at its end, so that among equally
cheap repairs the first in alphabetical order is taken.

Messages are ordered by a range shuffle, which spreads a long conversation over
many tasks. The search itself needs one character per message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.session import cut_lineage

SPACES = " \t\n\v\f\r"
BLOCK = 4
START, SYSTEM, USER, ASSISTANT = range(4)  # places in the pattern: what was written last
_NEXT = (USER, USER, ASSISTANT, USER)  # the place after a new user or assistant message
_KEEP = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_ROLES, _FAULTS = "sua-", ("", "blank", "duplicate", "truncated")
_CODES = {chr(65 + 4 * f + r): (role, fault) for f, fault in enumerate(_FAULTS) for r, role in enumerate(_ROLES)}
# What the search must know of a message: 0 pads a block, 1 has to go, the others have a role and may be truncated.
_SYMBOLS = {str(2 + r + 4 * cut): (role, bool(cut)) for cut in (0, 1) for r, role in enumerate(_ROLES)}
_DIGITS = str.maketrans({c: "1" if fault in _FAULTS[1:3] else next(d for d, s in _SYMBOLS.items() if s == (role, fault == "truncated")) for c, (role, fault) in _CODES.items()})

# How edits are written: keep, delete, make it a user's or an assistant's message, insert one of these. And their initials.
EDITS = {"K": "K", "D": "D", "u": "R", "a": "R", "U": "I", "A": "I"}

Vector = tuple[int, ...]


class Costs(NamedTuple):
    """What each edit costs; keeping a message costs nothing. `truncated` is added for a truncated message that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _inserting(vector: list[float], costs: Costs) -> Vector:
    for _ in vector:
        vector = [min(v, costs.insert + vector[n]) for v, n in zip(vector, _NEXT)]
    return tuple(vector)


def _options(place: int, symbol: str, after: Vector, costs: Costs) -> Iterator[tuple[str, float, int]]:
    """The edits that deal with one message: initial, cost of the whole rest, place after it."""
    yield "D", costs.delete + after[place], place
    if symbol != "1":
        role, cut = _SYMBOLS[symbol]
        extra = costs.truncated * cut
        if role in _KEEP[place]:
            yield "K", extra + after[_KEEP[place][role]], _KEEP[place][role]
        yield "R", extra + costs.rerole + after[_NEXT[place]], _NEXT[place]


def _before(symbol: str, after: Vector, costs: Costs) -> Vector:
    """The cost vector in front of a message, given the one behind it."""
    if symbol == "0":
        return after
    return _inserting([min(cost for _, cost, _ in _options(p, symbol, after, costs)) for p in range(4)], costs)


@cache
def _edit(place: int, symbol: str, after: Vector, costs: Costs) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits up to and including one message, and the place after it.

    Edits are written as in `EDITS`.
    """
    before, edits = _before(symbol, after, costs), ""
    while True:
        choices = [c for c in _options(place, symbol, after, costs) if c[1] == before[place]]
        if before[place] == costs.insert + before[_NEXT[place]]:
            choices.append(("I", before[place], _NEXT[place]))
        letter, _, place = min(choices)
        edits += {"R": "-ua"[place - 1], "I": "-UA"[place - 1]}.get(letter, letter)
        if letter != "I":
            return edits, place


class _Tables(NamedTuple):
    vectors: list[Vector]
    single: list[list[tuple[int, int]]]  # vector behind and message -> vector in front and cost taken off
    blocks: list[list[tuple[int, int]]]  # the same for `BLOCK` messages, read as a decimal number


@cache
def tables(costs: Costs) -> _Tables:
    """The steps over every message and every block of messages, for all vectors that can occur."""
    end = _inserting([0, float("inf"), float("inf"), 0], costs)
    vectors, number, single = [end], {end: 0}, []
    for vector in vectors:  # grows while it is read
        row = []
        for symbol in "0123456789":
            raw = _before(symbol, vector, costs)
            least = min(raw)
            new = tuple(v - least for v in raw)
            if new not in number:
                number[new] = len(vectors)
                vectors.append(new)
            row.append((number[new], least))
        single.append(row)
    blocks = single
    for _ in range(BLOCK - 1):
        blocks = [[(single[v][s][0], cost + single[v][s][1]) for s in range(10) for v, cost in row] for row in blocks]
    return _Tables(vectors, single, blocks)


def cheapest(codes: str, costs: Costs = Costs()) -> tuple[int, list[str]]:
    """The cost of repairing a conversation, and the edits that deal with each message."""
    t = tables(costs)
    symbols = codes.translate(_DIGITS)
    symbols = symbols.zfill(-(-len(symbols) // BLOCK) * BLOCK)
    vector, total, behind = 0, 0, []
    for at in range(len(symbols) - BLOCK, -1, -BLOCK):
        behind.append(vector)
        vector, cost = t.blocks[vector][int(symbols[at:at + BLOCK])]
        total += cost
    total += t.vectors[vector][START]
    place, edits = START, []
    for at, vector in zip(range(0, len(symbols), BLOCK), reversed(behind)):
        block, after = symbols[at:at + BLOCK], [vector]
        for symbol in block[:0:-1]:
            after.append(t.single[after[-1]][int(symbol)][0])
        for symbol, v in zip(block, reversed(after)):
            if symbol != "0":
                edit, place = _edit(place, symbol, t.vectors[v], costs)
                edits.append(edit)
    while edits and place not in (START, ASSISTANT):
        place = _NEXT[place]
        edits[-1] += "-UA"[place - 1]
    return int(total), edits


def _codes(role: Column, fault: Column) -> Column:
    """One letter per message for its role's initial and its fault, from 0 (none) to 3."""
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    return F.char(F.lit(65) + 4 * fault + initial)


def _gaps(blocks: list[dict]) -> int | None:
    """How many turn numbers are missing between the first and the last; None if they do not fit in 64 bits."""
    known = [b for b in blocks if b["low"] is not None]
    if not known:
        return 0
    distinct = sum(b["turns"] for b in known) - sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
    gaps = known[-1]["high"] - known[0]["low"] + 1 - distinct
    return gaps if gaps < 1 << 63 else None


def _audit(blocks: list[dict], costs: Costs) -> dict:
    codes = "".join(b["codes"] for b in blocks)
    roles, faults = "".join(_CODES[c][0] for c in codes), [_CODES[c][1] for c in codes]
    cost, edits = cheapest(codes, costs)
    return {"gaps": _gaps(blocks), **{f: faults.count(f) for f in _FAULTS[1:]},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost,
            "audit": "".join(EDITS[e] for edit in edits for e in edit), "edits": edits,
            "at": [b["start"] + i for b in blocks for i in range(len(b["codes"]))]}


_AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, edits array<string>, at array<long>"


def repair(messages: DataFrame, costs: Costs = Costs(), id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Finds the faults of every conversation and the cheapest edits that mend it.

    The first result has one row per conversation: `conv_id`, `gaps` (missing
    turn numbers), the number of `blank`, `duplicate` and `truncated` messages,
    each counted by its first fault, `illegal` (neighbours whose roles cannot
    follow each other), `cost`, and `audit`, the initials of the edits in order:
    Keep, Rerole, Delete, Insert. The second has the repaired messages: `conv_id`,
    `at`, `step`, `role` and `text`, in the order of `at` and `step`.

    A message is blank without any character but white space, a duplicate if its
    conversation has the same role and text before it, and truncated if it does
    not end in `.`, `!` or `?`. Messages are read by turn, those without a turn
    first, and within a turn by role and text. A null role or text counts as one
    space, and messages without a conversation id form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = messages.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # Long texts do not belong in the sampled borders of a range shuffle, and copies are spread by a random number.
    rows = rows.withColumns({"head": F.substring("text", 1, 64), "same": F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)), "spread": F.rand(1)})
    order = ["conv_id", "turn", "role", "head", "same", "spread"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("head", "spread")
    rows = cut_lineage(rows.withColumn("at", F.monotonically_increasing_id()), "ordered-messages")

    end = F.rtrim("text", F.lit(SPACES))
    known = rows.select("conv_id", "turn", "at", "role", "same", (end == "").alias("blank"), F.substring(end, -1, 1).isin(".", "!", "?").alias("ended"))
    first = known.groupBy("conv_id", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(~F.col("ended"), 3).otherwise(0)
    marked = known.join(first, "at", "left").select("conv_id", "turn", "at", _codes(F.col("role"), fault).alias("code"))
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda m: m["code"]), "")
    blocks = marked.groupBy("conv_id", F.shiftright("at", 10).alias("block")).agg(  # at most 1,024 messages
        F.min("at").alias("start"), in_order.alias("codes"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "codes", "low", "high", "turns"))).alias("blocks"))
    kind = whole.schema["conv_id"].dataType.simpleString()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            audits = [_audit(b, costs) for b in batch.column(1).to_pylist()]
            columns = [name.split()[0] for name in _AUDIT.split(", ")]
            types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
            yield pa.record_batch([batch.column(0), *[pa.array([a[c] for a in audits], t) for c, t in zip(columns, types)]], ["conv_id", *columns])

    audits = cut_lineage(whole.mapInArrow(solve, f"conv_id {kind}, {_AUDIT}"), "conversation-audits")
    edits = audits.select(F.explode(F.arrays_zip("at", "edits")).alias("e")).select("e.at", F.posexplode(F.split("e.edits", "")).alias("step", "edit")).where("edit not in ('D', '')")
    new_role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    repaired = rows.join(edits, "at").select("conv_id", "at", "step", new_role.alias("role"), F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text"))
    return audits.drop("at", "edits"), repaired


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """`conv_id` and `sha256` (lowercase hex) of each conversation's `role:text` lines, joined by newlines.

    A digest needs all text in order, so one task reads a conversation, row by
    row and without holding it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                line = f"{role}:{text}".encode("utf-8", "replace")
                if digest is None or conv != last:
                    if digest is not None:
                        ids.append(last)
                        digests.append(digest.hexdigest())
                    last, digest = conv, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.record_batch([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([last], batch.schema.field(0).type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select("conv_id", "role", "text")
    return rows.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
