"""The URL filter and embedding duplicates; addresses and vectors are made up for the tests."""

import numpy as np
import pandas as pd

from loomstat.llm import url_filter
from loomstat.llm.embedding_duplicates import MultiIndex, _compare, embedding_duplicates
from loomstat.llm.url_filter import Segmenter, filter_urls


def test_words_of_run_together_names():
    assert Segmenter({"cheap": 5, "pills": 4, "chea": 1, "the": 9}).words("cheappillsthe") == ["cheap", "pills", "the"]


def test_rules_and_words_judge_addresses(spark):
    urls = ["http://A.example.NET/en/1", "http://example.net/x", "https://x.org/fr/a?b", "http://example.com/de/", None, "no scheme",
            "http://badexample.com/de/1", "http://x.net"] + [f"http://cheap-pills{i}.com/a" for i in range(9)] + [
            f"http://garden-tools{i}.com/a" for i in range(30)] + ["http://cheappills.com/new", "http://gardentools.com/new"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rows = filter_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:8]] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/x", "net/"), ("x.org", "/fr/a", "org/fr/"),
        ("example.com", "/de/", "example.com/de/"), ("", "", None), ("", "", None), ("badexample.com", "/de/1", None),
        ("x.net", "", None)]
    assert [r.verdict for r in rows[:6]] == ["allow", "block", "allow", "block", "allow", "allow"]
    assert [r.verdict for r in rows[-2:]] == ["block", "allow"]
    assert filter_urls(pages.limit(0)).count() == 0


def test_rare_words_weigh_too(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "VOCABULARY", 3)
    urls = [f"http://cheap-pills{i}.com/a" for i in range(9)] + [f"http://garden-tools{i}.com/a" for i in range(30)] + [
        "http://cheappills.com/new", "http://gardentools.com/new"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    verdicts = [r.verdict for r in filter_urls(pages).orderBy("page_id").collect()]
    assert verdicts == ["block"] * 9 + ["allow"] * 30 + ["block", "allow"]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 20, axis=0) + rng.normal(size=(1200, 16)) * rng.choice([0.02, 0.1, 0.3], (1200, 1))
    vectors[7] = vectors[3]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[0][1], None), (2004, [1.0], 0),
           (2005, [None] + [1.0] * 15, 1), (2006, [float("inf")] + [1.0] * 15, 1), (2007, [], 1)]
    got = {r.vec_id: r for r in embedding_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.arange(1200) % 2
    near = (unit @ unit.T >= 0.98) & (same[:, None] == same)
    np.fill_diagonal(near, False)
    least = np.arange(1200)
    while True:
        lower = np.minimum(least, np.where(near, least, 1200).min(1))
        if (lower == least).all():
            break
        least = lower
    assert [got[i].n_links for i in range(1200)] == near.sum(1).tolist()
    assert [got[i].component_id for i in range(1200)] == least.tolist()
    assert [got[i].kept for i in range(1200)] == (least == np.arange(1200)).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)
    assert len(got) == len(rows) + len(odd)


def test_vectors_of_any_length_and_size_are_linked(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [2.0, 4.0, 6.0]), (3, [1e200, 2e200, 3e200]), (4, [1.0, 2.0]), (5, [1.0, 2.0]),
            (6, [1e-300, 2e-300]), (7, [3.0, 2.0, 1.0]), (8, [1.0, 2.0, 3.0, 0.0])]
    got = embedding_duplicates(spark.createDataFrame([(*r, "a") for r in rows], "vec_id long, embedding array<double>, label string"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == [
        (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 4), (5, 2, 4), (6, 2, 4), (7, 0, 7), (8, 0, 8)]
    assert embedding_duplicates(got.sparkSession.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_links_count_on_both_sides_if_one_side_finds_them():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 6))
    vectors[300:] = vectors[:300] + 0.05 * rng.normal(size=(300, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = MultiIndex(vectors, 8)
    index.reach = 0.02  # so short that some vectors don't find each other
    homes, visited = index.cells(vectors), index.visited(vectors)
    counts = np.zeros(600, int)
    rows = pd.DataFrame({"id": range(600), "vector": list(vectors), "copies": 1})
    for cell in set(homes):
        found = _compare(rows[[cell in cells for cells in visited]], rows[homes == cell], index)
        np.add.at(counts, found["id"].to_numpy(int), found["links"].to_numpy(int))
    asks = np.array([[home in cells for home in homes] for cells in visited])
    near = (vectors @ vectors.T >= 0.98) & ~np.eye(600, dtype=bool)
    assert (near & asks & ~asks.T).any()
    assert counts.tolist() == (near & (asks | asks.T)).sum(1).tolist()
