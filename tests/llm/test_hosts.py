"""Links between hosts and the trust that spreads over them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from geoharmony.llm import hosts


def test_hosts_are_linked_through_domains_without_pages(spark):
    pages = spark.createDataFrame([("blog.x.example.com", ""), ("example.com", ""), ("10.0.1.1", ""), ("com", "")], "host string, html string")
    links = {(row["source"], row["target"]) for row in hosts.host_links(pages).collect()}
    up = {("blog.x.example.com", "x.example.com"), ("x.example.com", "example.com")}
    assert links == up | {(target, source) for source, target in up}


def test_a_verdict_reaches_hosts_below_a_domain_without_pages(spark):
    pages = spark.createDataFrame([(1, "http://example.com/bad", ""), (2, "http://blog.x.example.com/", "")], "page_id long, url string, html string")
    judged = hosts.judge_pages(pages, [hosts.Rule("block", "example.com", "/bad")])
    assert {row["page_id"]: row["verdict"] for row in judged.collect()} == {1: "block", 2: "block"}


def test_distrust_reaches_hosts_many_links_away(spark):
    chain = [(i, f"http://site{i}.com/", f'<a href="http://site{i + 1}.com/">next</a>') for i in range(12)]
    pages = spark.createDataFrame([*chain, (12, "http://site12.com/", "")], "page_id long, url string, html string")
    judged = hosts.judge_pages(pages, [hosts.Rule("block", "site12.com", "/")])
    assert {row["verdict"] for row in judged.collect()} == {"block"}


def test_ranks_equal_plain_page_rank(spark):
    random.seed(4)
    names = [f"h{i}" for i in range(30)]
    weights = {(a, b): random.randint(1, 5) for a in names for b in random.sample(names, 3) if a != b}
    seeds = {name: (random.randint(0, 3), random.randint(0, 2)) for name in names[:8]}
    links = spark.createDataFrame([(*link, n) for link, n in weights.items()], "source string, target string, weight long")
    given = spark.createDataFrame([(name, *counts) for name, counts in seeds.items()], "host string, trust long, distrust long")
    found = {row["host"]: (row["trust"], row["distrust"]) for row in hosts.spread(links, given, tolerance=1e-9).collect()}

    total = sum(map(sum, seeds.values()))
    for side in range(2):
        flow = np.zeros((30, 30))
        for (a, b), n in weights.items():
            source, target = (a, b) if side == 0 else (b, a)
            flow[names.index(target), names.index(source)] += n
        flow /= np.maximum(flow.sum(axis=0), 1)
        start = np.array([seeds.get(name, (0, 0))[side] / total for name in names])
        want = np.linalg.solve(np.eye(30) - hosts.DAMPING * flow, (1 - hosts.DAMPING) * start)
        assert [found.get(name, (0, 0))[side] for name in names] == pytest.approx(want.tolist(), abs=1e-7)


def test_nulls_repeated_ids_and_empty_tables(spark):
    rows = [(1, None, None), (1, "http://a.org/x", None), (None, "http://a.org/x", ""), (2, "no address", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = sorted((str(r["page_id"]), r["host"], r["path"], r["rule"], r["verdict"]) for r in hosts.judge_pages(pages, [hosts.Rule("block", "a.org", "/x")]).fillna("-", ["rule"]).collect())
    assert judged == [("1", "", "", "-", "allow"), ("1", "a.org", "/x", "a.org/x", "block"), ("2", "", "", "-", "allow"), ("None", "a.org", "/x", "a.org/x", "block")]
    assert hosts.judge_pages(pages.where("page_id > 5"), []).count() == 0
