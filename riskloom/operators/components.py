"""Connected components by randomised contraction.

Each node selects the lowest-hash node among itself and its neighbours as its representative, and
the graph is contracted to those representatives. Each iteration removes a constant fraction of the
nodes on average, so even a long chain needs only a logarithmic number of iterations over shrinking
tables. See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("node"))
        for name in ("a", "b")
    ]
    return (
        edges.select(
            F.least(*endpoints).alias("lower"),
            F.explode(F.array("a", "b")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "x"), "a")
        .join(representatives.toDF("b", "y"), "b")
        .filter(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    The label is one of the component's nodes and is deterministic across runs.
    """
    edges, mappings = materialize(edges), []
    while True:
        mappings.append(materialize(_select_representatives(edges, seed=len(mappings))))
        contracted_edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mappings[-1]), edges=F.count("*")
        )
        release_materialized(edges)
        edges = contracted_edges
        if not metrics["edges"]:
            break

    labels = mappings[-1]
    for representatives in reversed(mappings[:-1]):
        joined = representatives.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.select("node", F.coalesce("final", "leader"))
    components = materialize(labels.toDF("node", "component"))
    release_materialized(edges, *mappings)
    return components
