"""Text operators against plain Python versions, on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from medledger.llm import components, exact, fuzzy_lines, mixing, near_text, passages, pieces, quality, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n int, digest string"


def texts():
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    long = [" ".join(r.choices(words, k=120)) for _ in range(6)]
    near = []
    for i in range(12):  # copies of one text with a few words changed
        w = long[0].split()
        w[r.randrange(120)] = f"x{i}"
        near.append(" ".join(w))
    passage = " ".join(long[1].split()[20:70])
    return [*long, *near, long[2], long[2].upper(), f"start\t{passage}\nend", f"{passage}  {passage}", None, "", " \n ", "one", "ONE", "one two three",
            "é É ß", "same " * 200, "a\x0bb\x0cc", "word" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "clashing name") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_repeated_passages(docs, none):
    words = {i: WORD.findall(t or "") for i, t in enumerate(texts())}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    assert any(n > 1 for n in seen.values())
    for r in passages.remove_repeats(docs).collect():
        w = words[r.doc_id]
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.text == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert passages.remove_repeats(none).count() == 0


def test_repeated_passages_of_rows_that_share_or_lack_an_id(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"start {passage}"), (1, "short"), (None, f"{passage} end"), (None, "other"), (2, passage)]
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((repr(r.doc_id), r.n_removed, r.text) for r in got) == [("1", 0, "short"), ("1", 60, "start"), ("2", 60, ""), ("None", 0, "other"), ("None", 60, "end")]


def test_near_duplicates(docs, none):
    sets = {}
    for i, t in enumerate(texts()):
        w = WORD.findall(fold(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_text.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_text.near_duplicates(none).count() == 0


def test_near_duplicates_linked_by_a_text_without_an_id(spark):
    w = [f"w{i}" for i in range(100)]
    between = " ".join([*w[:50], "x", *w[51:]])
    rows = [(1, " ".join(w)), (None, between), (None, between), (2, between.replace("w20 ", "y ").replace("w80 ", "z "))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Sets of 96 shingles: one changed word leaves 91 of 101 shared, two 86 of 106, three 81 of 111.
    assert {(r.doc_id, r.component_id) for r in near_text.near_duplicates(docs, percent=80).collect()} == {(1, 1), (None, 1), (2, 1)}


def test_near_duplicates_store_less_than_the_texts(spark):
    r = random.Random(4)
    words = [[f"w{r.randrange(10**6)}" for _ in range(400)] for _ in range(600)]
    for a, b in zip(words[::2], words[1::2]):  # a common passage, but no near copies
        b[100:160] = a[200:260]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id long, text string").coalesce(2)
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = stored()
    assert near_text.near_duplicates(docs).where("doc_id <> component_id").count() == 0
    assert stored() - before < sum(len(" ".join(w)) for w in words) / 4


def test_near_duplicates_compare_few_texts_of_a_large_group(spark, monkeypatch):
    r = random.Random(3)
    parts = [[" ".join(f"p{i}{v}{k}" for k in range(10)) for v in "ab"] for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(r.choice(p) for p in parts)) for i in range(150)], "doc_id long, text string")
    compared, similar = [], near_text._similar
    monkeypatch.setattr(near_text, "_similar", lambda pairs, *args: compared.append(pairs.count()) or similar(pairs, *args))

    def shingles(text):
        w = text.split()
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)}

    sets = {x.doc_id: shingles(x.text) for x in docs.collect()}
    links = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    component = {a: a for a in sets}
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert {x.doc_id: x.component_id for x in near_text.near_duplicates(docs).collect()} == component
    assert sum(compared) < 2 * len(sets)  # most of the 11,175 pairs share a rare shingle, and few are similar


def test_near_duplicates_do_not_compare_long_texts_that_share_a_passage(spark, monkeypatch):
    r = random.Random(6)
    words = [[f"w{r.randrange(10**7)}" for _ in range(3000)] for _ in range(12)]
    for a, b in zip(words[::2], words[1::2]):
        b[500:700] = a[500:700]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id long, text string")
    compared, similar = [], near_text._similar
    monkeypatch.setattr(near_text, "_similar", lambda pairs, *args: compared.append(pairs.count()) or similar(pairs, *args))
    assert {x.doc_id: x.component_id for x in near_text.near_duplicates(docs).collect()} == {i: i for i in range(12)}
    assert sum(compared) == 0


def test_exact_duplicates_and_later_batches(spark, docs, none):
    index = exact.DigestIndex(spark, buckets=4)
    groups = {}
    for i, t in enumerate(texts()):
        groups.setdefault(fold(t), []).append(i)
    for r in exact.deduplicate(docs, index).collect():
        same = groups[fold(texts()[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.digest == hashlib.sha256(fold(texts()[r.doc_id]).encode()).digest()
    later = spark.createDataFrame([(900, "ONE"), (901, "new text")], "doc_id long, text string")
    assert {(r.doc_id, r.kept) for r in exact.deduplicate(later, exact.DigestIndex(spark, index.path, 4)).collect()} == {(900, False), (901, True)}
    assert exact.deduplicate(none, index).count() == 0


def test_mix_meets_every_budget(docs, none):
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
        assert mine[0].target <= 2 * mine[0].source_size == 2 * sum(r.size for r in mine)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix(docs.repartition(5)).collect()))
    drawn = mixing.draw(docs, mixed)
    assert drawn.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in drawn.collect()) == sum(r.taken for r in rows)
    assert mixing.mix(none).count() == 0


def test_pieces_equal_the_library(docs, none):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = pieces.decode(pieces.encode(docs)).collect()
    assert len(rows) == len(texts())
    for r in rows:
        assert r.pieces == library.encode(r.text or "") and r.decoded == (r.text or "")
    assert pieces.encode(none).count() == 0
    again = pieces.decode(pieces.encode(docs.selectExpr("doc_id", "text", "'x' pieces", "1 DECODED")))
    assert again.columns == ["doc_id", "text", "pieces", "decoded"] and again.where("decoded = coalesce(text, '')").count() == len(rows)


def test_token_histogram(docs, none):
    lengths = token_counts.token_lengths(docs)
    n = [r.n_tokens for r in lengths.collect()]
    histogram = token_counts.length_histogram(lengths)
    for r in histogram.collect():
        assert (r.n_docs, r.docs_over, r.total_tokens) == (n.count(r.context_limit), sum(x > r.context_limit for x in n), sum(n))
        assert r.truncated_tokens == sum(min(x, r.context_limit) for x in n)
    assert [r.truncated_tokens for r in token_counts.at_limits(histogram, [7]).collect()] == [sum(min(x, 7) for x in n)]
    assert token_counts.length_histogram(token_counts.token_lengths(none)).count() == 0


def test_quality_separates_held_out_texts(spark, none):
    r = random.Random(3)
    rows = [(i, " ".join(f"word{r.randrange(900)}" for _ in range(60)) if i % 2 else "BUY!!! NOW!!! " * r.randrange(5, 30)) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = quality.score(docs, labels).collect()
    held = [x for x in scored if x.held_out and x.doc_id < 200]
    assert len(scored) == 202 and held and all(x.predicted == x.doc_id % 2 for x in held)
    assert {x.score for x in quality.score(docs, labels.limit(0)).collect()} == {0.5}


def test_similar_lines_leave_one_occurrence(spark, none):
    line = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, f"{line}\n\nfirst"), (2, f"second\n{line.upper()}\n"), (3, line.replace("word40 ", "word4 ")), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in fuzzy_lines.remove_repeated_lines(docs).collect()}
    assert got == {1: (0, f"{line}\n\nfirst"), 2: (1, "second\n"), 3: (1, ""), 4: (0, ""), 5: (0, "")}
    assert fuzzy_lines.remove_repeated_lines(none).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("percent", [90, 75])
def test_every_similar_short_line_is_found(spark, percent):
    r = random.Random(11)
    lines = []
    for n in [*range(5, 16)] * 8:  # lines of 5 to 15 words, each followed by a copy with letters replaced, added and removed
        line = " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randrange(2, 9))) for _ in range(n))
        copy = list(line)
        for _ in range(r.randint(1, len(line) * (100 - percent) // 100)):
            at = r.randrange(1, len(copy) - 1)
            copy[at:at + 1] = r.choice(["", "é", copy[at] + "z"])
        lines += [line, " ".join("".join(copy).split())]
    assert max(map(len, lines)) <= fuzzy_lines.SHORT
    similar = {i for i in range(1, len(lines), 2) if distance(lines[i - 1], lines[i]) <= max(len(lines[i - 1]), len(lines[i])) * (100 - percent) // 100}
    assert len(similar) > 60
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {x.doc_id for x in fuzzy_lines.remove_repeated_lines(docs, percent).collect() if x.n_removed} == similar


def test_most_similar_long_lines_are_found(spark):
    r, recall = random.Random(3), []
    word = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randrange(2, 9)))
    for low, high in ((fuzzy_lines.SHORT + 1, 200), (201, 400), (401, 900)):
        lines = []
        for _ in range(60):  # each line is followed by a copy with several words replaced
            words = [word() for _ in range(200)]
            while len(" ".join(words)) > r.randint(low, high):
                words.pop()
            copy, left = list(words), len(" ".join(words)) * 8 // 100
            for i in r.sample(range(len(words)), len(words)):
                new = word()
                if max(len(new), len(words[i])) <= left:
                    left -= max(len(new), len(words[i]))
                    copy[i] = new
            lines += [" ".join(words), " ".join(copy)]
        similar = {i for i in range(1, 120, 2) if distance(lines[i - 1], lines[i]) <= max(len(lines[i - 1]), len(lines[i])) // 10}
        docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
        found = {x.doc_id for x in fuzzy_lines.remove_repeated_lines(docs).collect() if x.n_removed}
        assert len(similar) == 60 and found <= similar, low
        recall.append(len(found) / 60)
    assert recall[0] >= 0.85 and min(recall[1:]) >= 0.9, recall


def test_lines_of_rows_that_share_or_lack_an_id(spark):
    docs = spark.createDataFrame([(7, "one line\nmine"), (7, "other\none line"), (None, "one line\nmine too, at length"), (9, "one line")], "doc_id long, text string")
    got = sorted(((x.doc_id, x.n_removed, x.text) for x in fuzzy_lines.remove_repeated_lines(docs).collect()), key=repr)
    assert got == [(7, 1, "mine"), (7, 1, "other"), (9, 0, "one line"), (None, 1, "mine too, at length")]


def test_nodes_with_a_rare_token_are_compared_with_the_nearest_at_once(spark):
    # The sketch is a place on a line here, and nodes are linked if they lie next to each other.
    rows = [(1, i, 1, place, 6) for i, place in enumerate([0, 70, 1, 71, 40, 41])]
    postings = spark.createDataFrame(rows, "token long, node long, n long, sketch long, sets long")
    compared = []

    def linked(pairs):
        compared.append({(x.a, x.b) for x in pairs.collect()})
        place = postings.select("node", "sketch")
        both = pairs.join(place.toDF("a", "s"), "a").join(place.toDF("b", "t"), "b")
        return both.where("abs(s - t) = 1").select("a", "b")

    groups = components.similar_groups(postings, lambda n, m: n == m, linked, near=lambda n, s, m, t: 100 - F.abs(s - t))
    assert {(x.node, x.component) for x in groups.collect()} == {(0, 0), (2, 0), (1, 1), (3, 1), (4, 4), (5, 4)}
    assert compared[0] == {(0, 2), (1, 3), (4, 5)}
