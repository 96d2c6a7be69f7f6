"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the smallest hash, then rebuilds the
edges between the merged groups. The graph shrinks by a constant factor in expectation regardless of topology, so
even long chains take a logarithmic number of iterations. Partial aggregation handles skew from high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.keyed import skew_safe_join
from platewise.sources.storage import checkpoint

# A hub takes the smallest hash in its neighbourhood, so reusing the seed merges all its neighbours in the next iteration.
PASSES_PER_HASH = 3


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges as ordered (`low`, `high`) pairs."""
    src, dst = edges.columns
    ordered = edges.filter(F.col(src) != F.col(dst)).select(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    )
    return checkpoint(ordered.distinct())


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` in `edges` to its `leader`: the node with the smallest hash among itself and its neighbours."""
    low, high = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("id"))
        for name in edges.columns
    )
    candidates = edges.select(
        F.least(low, high).alias("candidate"),
        F.explode(F.array("low", "high")).alias("node"),
    )
    return checkpoint(
        candidates.groupBy("node").agg(F.min("candidate")["id"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = skew_safe_join(df, leaders.toDF(column, "_leader"), [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to its `component`, identified by the component's smallest node.

    `edges` must have two columns of the same type. Edge direction, duplicates and null endpoints are ignored.
    """
    edges = _normalize_edges(edges)
    leader_history = []
    while not edges.isEmpty():
        leaders = _find_leaders(edges, seed=len(leader_history) // PASSES_PER_HASH)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "low", leaders), "high", leaders)
        )
        leader_history.append(leaders)
    if not leader_history:
        return edges.toDF("node", "component")

    roots = leader_history.pop()
    for leaders in reversed(leader_history):
        roots = _relabel_nodes(leaders, "leader", roots)
    roots = checkpoint(roots)
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_safe_join(roots, component_ids, ["leader"], "inner").drop("leader")
