"""The bucketed ordering primitives against plain Python, on skewed inputs."""

from medledger.operators.ordering import positions, previous_values, splits_for, with_bucket


def test_clustered_values_still_give_balanced_buckets_and_exact_positions(spark):
    # most values packed near zero, a few spread up to 10^15: equal-width buckets would put
    # nearly everything in the first one
    vals = list(range(3000)) + [10 ** 15 - i * 10 ** 12 for i in range(30)]
    df = spark.createDataFrame([(v, v % 7) for v in vals], "seq long, k long")
    splits = splits_for(df, "seq", rows_per_bucket=100)
    sizes = [r[1] for r in with_bucket(df, "seq", splits).groupBy("_bucket").count().collect()]
    assert len(sizes) > 20 and max(sizes) <= 200
    got = {r.seq: r.position for r in positions(df, "seq", rows_per_bucket=100).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(vals))}
    per_key = {(r.k, r.seq): r.position for r in positions(df, "seq", keys=["k"], rows_per_bucket=100).collect()}
    for k in range(7):
        mine = sorted(v for v in vals if v % 7 == k)
        assert [per_key[(k, v)] for v in mine] == list(range(1, len(mine) + 1))


def test_previous_values_across_many_buckets_of_one_hot_key(spark):
    # one key holds most events; the previous event of each must cross bucket borders
    events = [(1 if i % 5 else 2, i * 3, f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(events, "key long, seq long, v string")
    base = spark.createDataFrame([(1, "base1"), (2, "base2")], "key long, v string")
    got = {r.seq: r.previous.v for r in previous_values(df, "key", "seq", ["v"], base=base,
                                                        rows_per_bucket=64).collect()}
    last = {1: "base1", 2: "base2"}
    want = {}
    for key, seq, v in sorted(events, key=lambda e: e[1]):
        want[seq] = last[key]
        last[key] = v
    assert got == want
