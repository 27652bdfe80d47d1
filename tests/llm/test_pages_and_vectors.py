"""Archives and embeddings, on small rows made up for the tests."""

import numpy as np

from medledger.llm import near_vectors, warc


def test_archives_round_trip(spark, out):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 5000, *[f"<p>{i}</p>" * 40 for i in range(40)]]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/{i} x\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, out), out).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        first, r = last[h or ""], rows[i]
        assert r.payload_bytes == len((h or "").encode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload is None if first != i else bytes(r.payload) == (h or "").encode()
    assert warc.read_archives(warc.write_archives(pages.limit(0), out), out).count() == 0


def test_linked_vectors_equal_brute_force(spark):
    r = np.random.default_rng(2)
    base = r.normal(size=(40, 32))
    near = base[0] + r.normal(size=(60, 32)) * 0.15
    x = np.concatenate((base, near, base[:3]))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [1.0]), (904, [None] * 32), (905, [])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.where(links, group, len(x)).min(1)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {v.vec_id: (v.n_links, v.component_id) for v in near_vectors.link(vectors, block_rows=16).collect()}
    assert got == {i: (int(links[i].sum()) - 1, int(group[i])) for i in range(len(x))} | {i: (0, i) for i in range(900, 906)}
    assert near_vectors.link(vectors.limit(0)).count() == 0
