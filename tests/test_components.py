"""Claim clusters: hand-made graph and a union-find brute force."""

import logging
import random
from collections import defaultdict

import pytest

from letterflow.operators.components import connected_components
from letterflow.plans import reports
from letterflow.sources.tables import CLAIMS, VEHICLES

from .conftest import ODD, SMALL
from .helpers import duck


def brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, v in edges:
        a, b = find(("c", c)), find(("v", v))
        if a != b:
            parent[a] = b
    comp = defaultdict(set)
    for c, _ in edges:
        comp[find(("c", c))].add(c)
    return {c: (min(m), len(m)) for m in comp.values() for c in m}


def test_chain_hub_and_exclusions(spark):
    claims = spark.createDataFrame([(i, f"C{i}", None, None, None, None) for i in range(1, 9)],
                                   CLAIMS)
    vehicles = spark.createDataFrame(
        [(5, "A", None, None, None), (4, "A", None, None, None), (4, "B", None, None, None),
         (3, "B", None, None, None), (3, "C", None, None, None), (1, "C", None, None, None),
         (6, "UNKNOWN", None, None, None), (7, "UNKNOWN", None, None, None),
         (6, None, None, None, None), (8, "D", None, None, None), (99, "D", None, None, None),
         (2, "unknown", None, None, None)], VEHICLES)
    got = {r.ClaimID: (r.ClusterID, r.ClusterSize)
           for r in reports.related_claim_clusters(claims, vehicles).collect()}
    assert got == {1: (1, 4), 3: (1, 4), 4: (1, 4), 5: (1, 4), 8: (8, 1), 2: (2, 1)}


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_matches_union_find(spark, tables_dir):
    claims = spark.read.schema(CLAIMS).parquet(f"{tables_dir}/claims.parquet")
    vehicles = spark.read.schema(VEHICLES).parquet(f"{tables_dir}/vehicles.parquet")
    got = {r.ClaimID: (r.ClusterID, r.ClusterSize)
           for r in reports.related_claim_clusters(claims, vehicles).collect()}
    edges = duck(tables_dir).execute(
        "SELECT DISTINCT v.ClaimID, v.VIN FROM vehicles v JOIN claims c ON v.ClaimID = c.ClaimID "
        "WHERE v.VIN IS NOT NULL AND v.VIN <> 'UNKNOWN'").fetchall()
    assert got == brute_force(edges)


@pytest.mark.parametrize("order", ["descending", "shuffled"])
def test_long_chains_take_few_rounds(spark, caplog, order):
    n = 1000
    chain = [1, *range(n, 1, -1)]
    if order == "shuffled":
        random.Random(3).shuffle(chain)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    with caplog.at_level(logging.INFO, logger="letterflow.components"):
        got = connected_components(edges, "a", "b").collect()
    assert sorted(map(tuple, got)) == [(i, 1) for i in range(1, n + 1)]
    assert len(caplog.records) <= 16


def test_null_loop_and_no_edges(spark):
    edges = spark.createDataFrame([(None, 1), (2, 2), (4, 3), (3, 4), (4, 3)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges, "a", "b").collect())) == [(2, 2), (3, 3), (4, 3)]
    assert connected_components(edges.limit(0), "a", "b").collect() == []
