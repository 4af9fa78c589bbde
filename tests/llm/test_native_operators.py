"""URL filter, shards, vectors and components against brute force; none of the first two may run Python."""

from __future__ import annotations

import struct
from collections import Counter

import numpy as np
import pytest
import xxhash

from faultline.llm import components, embedding_join, sharding, url_filter

RULES = [("com", "/"), ("example.com", "/en/"), ("www.example.com", "/en/"), ("net", "/es/"), ("net", "/fr/")]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_longest_rule_decides(spark):
    urls = [
        None, "", "no scheme", "http://", "http://a.com", "http://a.com/", "HTTPS://WWW.Example.com/en/x?y#z", "http://example.com/en/",
        "http://badexample.com/en/", "http://example.com/de/://x", "ftp://a.b.net/es/?q", "http://net/fr/a#b", "http://com/?x", "http://a.org/en/",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, urls[5]])], "page_id long, url string, rule string")
    rows = url_filter.judge_urls(pages, spark.sql(url_filter.CRAWL_RULES_SQL)).collect()
    assert len(rows) == len(urls) + 1
    for row in rows:
        fitting = [h + p for h, p in RULES if ("." + row.host).endswith("." + h) and row.path.startswith(p)]
        assert row.rule == max(fitting, key=len, default=None)
    assert {r.page_id: (r.host, r.path, r.verdict) for r in rows}[6] == ("www.example.com", "/en/x", "allow")


def test_shards_are_even_and_stable(spark):
    table = sharding.slot_table([f"shard-{i}" for i in range(10)], 10_007)
    larger = sharding.slot_table([f"shard-{i}" for i in range(11)], 10_007)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert np.mean(np.array(table) != np.array(larger)) < 0.25
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "doc_id long, shard string")
    placed = sharding.assign_shards(rows, "doc_id", shards=3, slots=101)
    assert placed.columns == ["doc_id", "shard"] and placed.count() == 4
    assert placed.where("doc_id = 1").distinct().count() == 1


def test_shards_follow_the_table_and_are_written_whole(spark, tmp_path):
    keys = [0, 1, -5, 2**60, *range(100, 400), *[7] * 200]
    placed = sharding.assign_shards(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "doc_id long, slot int"), "doc_id")
    table = sharding.slot_table([f"shard-{i}" for i in range(sharding.SHARDS)])
    expected = sorted((k, i, table[_signed(xxhash.xxh64_intdigest(struct.pack("<q", k), seed=42)) % sharding.SLOTS]) for i, k in enumerate(keys))
    assert sorted(map(tuple, placed.collect())) == expected
    sharding.write_shards(placed, str(tmp_path / "shards"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "shards")).collect())) == expected


def test_urls_and_shards_run_no_python(spark):
    pages = spark.range(3).selectExpr("id AS page_id", "'http://a.com/' AS url")
    for result in (url_filter.judge_urls(pages, spark.sql(url_filter.CRAWL_RULES_SQL)), sharding.assign_shards(pages, "page_id")):
        plan = result._jdf.queryExecution().toString()
        assert not [word for word in ("Python", "Pandas", "Arrow", "ExternalRDD") if word in plan]


@pytest.mark.parametrize("tile", [embedding_join.TILE, 3])
def test_vector_links_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_join, "TILE", tile)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    vectors = [list(map(float, centres[i % 12] + random.normal(0, 0.12, 16))) for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[i], i % 2) for i in range(4)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(300 + i, v, 1) for i, v in enumerate(odd)] + [(400, vectors[0], None), (401, vectors[0][:8], 0)]
    usable = [i for i, r in enumerate(rows) if r[0] < 300]
    links, root = Counter(), list(range(len(rows)))
    for a in usable:
        for b in usable:
            x, y = np.array(rows[a][1]), np.array(rows[b][1])
            if a != b and rows[a][2] == rows[b][2] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[a] += 1
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    assert links
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    expected = sorted((r[0], links[i], smallest[root[i]], r[0] == smallest[root[i]]) for i, r in enumerate(rows))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, embedding_join.similar_vectors(table).collect())) == expected


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (101, 103), (103, 102), (102, 101)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 101 for i in (101, 102, 103)}
