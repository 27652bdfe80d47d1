"""Conversation repair against a plain search over single edits; all messages are made up for the tests, many of them damaged on purpose."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from medledger.llm import turns
from medledger.llm.turns import Costs

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(messages, costs=Costs()):
    """Cost, audit and written messages of the best repair, by a search that tries every edit one at a time."""
    done, heap = set(), [(0, "", 0, "", ())]
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(messages) and last in ("", "a"):
            return cost, audit, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + costs.insert, audit + "I", at, new[0], (*out, (new, ""))))
        if at < len(messages):
            role, text, fault = messages[at]
            heapq.heappush(heap, (cost + costs.delete, audit + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = cost + costs.truncated * (fault == "truncated")
                if role[:1] and role[:1] in FOLLOWS[last]:
                    heapq.heappush(heap, (extra, audit + "K", at + 1, role[0], (*out, (role, text))))
                heapq.heappush(heap, (extra + costs.rerole, audit + "R", at + 1, new[0], (*out, (new, text))))


def expected(rows, costs=Costs()):
    """The audit row and the transcript digest of every conversation."""
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, group in groups.items():
        group.sort()
        seen, marked = set(), []
        for _, _, role, text in group:
            words = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        known = {t for has, t, *_ in group if has}
        cost, audit, written = cheapest(marked, costs)
        out[conv] = (max(known) - min(known) + 1 - len(known) if known else 0, *[sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")],
                     sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])), cost, audit,
                     hashlib.sha256("\n".join(f"{r}:{t}" for r, t in written).encode()).hexdigest())
    return out


def check(spark, rows, costs=Costs()):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    audits, repaired = turns.repair(df.selectExpr("*", "1 as at", "'x' as code", "0 as step", "turn as first"), costs)
    digests = {r.conv_id: r.sha256 for r in turns.transcript_digests(repaired).collect()}
    got = {r[0]: (*r[1:], digests.get(r[0], hashlib.sha256(b"").hexdigest())) for r in audits.collect()}
    assert got == expected(rows, costs)


def conversations(seed):
    r = random.Random(seed)
    texts = ["Fine.", "Why?", "Ünd so!", "cut of", "", " \n", None, "Long. " * 40, "Fine.  \t"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [(c, r.choice([None, *range(8)]), r.choice(roles), r.choice(texts)) for c in [None, *range(150)] for _ in range(r.randrange(1, 9))]


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=1, delete=3, insert=1, truncated=1)])
def test_repairs_equal_a_search_over_single_edits(spark, costs):
    check(spark, conversations(3), costs)


def test_long_conversation_and_many_copies(spark):
    long = [(1, i, "user" if i % 2 else "assistant", f"Message {i}.") for i in range(3000)]
    check(spark, [*long, *[(2, 5, "user", "Again.")] * 3000, (2, 6, "assistant", "Yes.")])


def test_no_conversations(spark):
    audits, repaired = turns.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.count() == repaired.count() == turns.transcript_digests(repaired).count() == 0
