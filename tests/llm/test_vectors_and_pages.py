"""Vector searches against brute force, and pages against what was archived."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest

from loancast.llm import multiindex, multiprobe, warc
from loancast.llm.components import connected_components
from loancast.sources import workspace


@pytest.fixture(scope="module")
def table(spark):
    """Random vectors, near and exact copies of some, and vectors that can't be compared."""
    random = np.random.default_rng(1)
    known = random.standard_normal((800, 16))
    known[600:700] = known[0] + 0.02 * random.standard_normal((100, 16))
    known[700:800] = known[1]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    rows = [*enumerate(known.tolist()), *enumerate(odd, 800)]
    return known, spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, id string")


def test_neighbours(table):
    known, rows = table
    found = {}
    for r in multiprobe.nearest_neighbours(rows, every=20, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 800, 20))
    hits = 0
    for q, near in found.items():
        score = (known * known[q]).sum(1)
        order = [int(i) for i in np.lexsort((np.arange(800), -score)) if i != q][:10]
        hits += len({i for _, i, _ in near} & set(order))
        assert [n for n, _, _ in near] == list(range(1, 11))
        assert [s for _, _, s in near] == pytest.approx([score[i] for _, i, _ in near], abs=1e-12)
        assert near == sorted(near, key=lambda x: (-x[2], x[1]))
    assert hits >= 0.9 * 400


def test_no_query_gets_fewer_rows_than_there_are(spark):
    known = np.random.default_rng(2).standard_normal((120, 8))
    for n, wanted in ((120, 20), (15, 14), (1, 0)):
        rows = spark.createDataFrame(list(enumerate(known[:n].tolist())), "vec_id bigint, embedding array<double>")
        found = Counter(r.query_id for r in multiprobe.nearest_neighbours(rows, every=1, k=20, recall=0.3).collect())
        assert found == (dict.fromkeys(range(n), wanted) if wanted else {})


def test_similar_vectors(table):
    known, rows = table
    unit = known / np.linalg.norm(known, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    group = np.arange(800)
    for _ in range(10):
        group = np.array([group[row].min() for row in links])
    found = {r.vec_id: r for r in multiindex.similar_vectors(rows).collect()}
    assert len(found) == 807
    for i in range(807):
        wanted = (int(links[i].sum()) - 1, int(group[i])) if i < 800 else (0, i)
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (*wanted, wanted[1] == i)


def test_links_found_from_one_side_count_for_both(spark, monkeypatch):
    random = np.random.default_rng(3)
    known = random.standard_normal((20, 8)).repeat(15, 0) + 0.3 * random.standard_normal((300, 8))
    unit = known / np.linalg.norm(known, axis=1, keepdims=True)
    grid = multiindex.Grid((unit[::20, :4].copy(), unit[5::20, 4:].copy()), 0.02)
    monkeypatch.setattr(multiindex, "fit_grid", lambda *_: grid)
    visits, near = grid.visited(unit)[:, grid.cells(unit)], unit @ unit.T >= 0.9
    assert (near & visits & ~visits.T).any()
    rows = spark.createDataFrame(list(enumerate(known.tolist())), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in multiindex.similar_vectors(rows).collect()}
    assert found == dict(enumerate(((near & (visits | visits.T)).sum(1) - 1).tolist()))


def test_empty_vector_tables(spark):
    rows = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert multiprobe.nearest_neighbours(rows).count() == 0
    assert multiindex.similar_vectors(rows).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (1, 0)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 150)}}


# Made-up pages.
PAGES = [
    (5, "http://www.b.example/x?q=1 2%41#top", "<p>same</p>"),
    (3, "https://a.b.example:8080/", "<p>same</p>"),
    (9, None, None),
    (4, "not a url\r\n", ""),
    (7, "http://[bad", "é" * 70_000),
    *[(i, "http://hot.example/", f"<p>{i % 40}</p>") for i in range(100, 2300)],
]


def test_pages_come_back_from_the_archive(spark):
    rows = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    first = {}
    for i, _, html in sorted(PAGES, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    wanted = set()
    for i, url, html in PAGES:
        data, original = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        wanted.add((i, url, len(data), digest, "response" if original == i else "revisit", None if original == i else original))
    assert {tuple(r) for r in warc.archived(rows).collect()} == wanted
    assert warc.archived(rows.limit(0)).count() == 0


def test_every_version_of_a_page_is_archived(spark):
    pages = [(1, "http://a.example/", "<p>old</p>"), (2, "http://b.example/", "<p>old</p>"), (2, "http://b.example/", "<p>new</p>")]
    folder = workspace.run_dir(spark, "test-versions")
    captures = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    found = {(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_records(captures, folder).collect()}
    assert found == {(1, None, b"<p>old</p>"), (2, 1, None), (2, None, b"<p>new</p>")}


def test_a_capture_is_found_by_its_url(spark):
    rows = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    folder = workspace.run_dir(spark, "test-archive")
    index = warc.IndexReader(warc.build_index(warc.write_archives(rows, folder), f"{folder}/index"))
    assert [c[1] for c in index.find(warc.url_key("http://a.b.example/"))] == [3]
    assert [c[1] for c in index.find(warc.url_key("http://hot.example/"))] == list(range(100, 2300))
    assert list(index.find("example,none)/")) == []
    assert warc.url_key("http://Blog.Example.org:80/a#b") == "org,example,blog)/a"
