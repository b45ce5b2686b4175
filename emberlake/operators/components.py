"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then drops self-loops.
The graph shrinks by a constant factor in expectation regardless of topology, so a chain of a billion edges
needs a few dozen iterations over shrinking tables. Neighbours are aggregated without building adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from emberlake.operators.joins import lookup_join
from emberlake.runtime.scratch import release_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another. A component's ID is one of its nodes.

    ``edges`` must have two non-null columns of the same integer or string type. Only the result is left in
    the scratch directory.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b"), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        # Use each seed twice: the first iteration relabels a hub as its lowest-hash neighbour, and the second
        # merges the remaining neighbours into it.
        mapping = materialize(
            _min_hash_neighbours(edges, seed=len(mappings) // 2), "moves"
        )
        previous_df = edges
        edges = materialize(_contract_edges(edges, mapping), "edges")
        release_materialized(previous_df)
        mappings.append(mapping)
    release_materialized(edges)
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = lookup_join(mapping, labels.toDF("target", "final"), ["target"])
        previous_df = labels
        labels = materialize(
            joined_df.selectExpr("node", "nvl(final, target) AS target"), "labels"
        )
        release_materialized(previous_df, mapping)
    return labels.toDF("node", "component")


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges).toDF(node_col, "component")
    return lookup_join(df, labels, [node_col]).withColumn(
        "component", coalesce("component", node_col)
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS target"
    )
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    return candidates.groupBy("node").agg(
        expr(f"min_by(target, xxhash64({seed}, target)) AS target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = edges
    for endpoint in ("a", "b"):
        mapped_edges = lookup_join(
            mapped_edges,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            keys_as_in=edges,
        )
    non_loop_edges = mapped_edges.where("new_a != new_b")
    return non_loop_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
