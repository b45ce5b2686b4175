"""Partition the candidates of a similarity join into tiles without enumerating candidate pairs.

A *membership* row assigns a ``node`` to a ``branch``; nodes on the same branch are candidates for each other. Nodes
are packed into size-bounded *blocks*, and a pair of blocks forms a *tile*. A node is assigned only to tiles in which
it has a candidate, so a large branch spans as many tiles as it needs, and a sparse one costs no more than its pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, greatest

from emberlake.operators.joins import lookup_join
from emberlake.runtime.scratch import materialize

# Limits on the average block size; whichever is reached first applies.
MAX_BLOCK_TEXTS = 256
MAX_BLOCK_WORDS = 250_000


def pack(nodes: DataFrame, texts_per_block: int) -> DataFrame:
    """Assign each node a ``block`` within its ``home`` group, and flag groups with multiple blocks as ``crowded``.

    The choice of ``home`` does not affect the candidates, but co-locating neighbours minimizes tile assignments.
    """
    num_blocks = ceil(
        greatest(count("*") / texts_per_block, F.sum("words") / MAX_BLOCK_WORDS)
    ).alias("blocks")
    oversized = materialize(
        nodes.groupBy("home").agg(num_blocks).where("blocks > 1"), "crowds"
    )
    block = "xxhash64(home, pmod(xxhash64(node), nvl(blocks, 1))) AS block"
    return lookup_join(nodes, oversized, ["home"]).selectExpr(
        *nodes.columns, block, "blocks IS NOT NULL AS crowded"
    )


def assign_all_pair_tiles(memberships: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign nodes to tiles so that every pair of nodes on a branch is compared in exactly one tile."""
    members = _join_blocks(memberships, blocks)
    branch_blocks = members.selectExpr("branch", "block AS other").distinct()
    return _build_tile_assignments(
        lookup_join(members, branch_blocks, ["branch"], "inner")
    )


def assign_hub_tiles(memberships: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each node with one hub block on each of its branches. Assignments grow linearly with the node count."""
    members = _join_blocks(memberships, blocks)
    to_hubs = lookup_join(
        members,
        members.groupBy("branch").agg(F.min("block").alias("other")),
        ["branch"],
    )
    reverse_pairs = (
        to_hubs.select("branch", "other", "block")
        .distinct()
        .toDF("branch", "block", "other")
    )
    return _build_tile_assignments(
        to_hubs.unionByName(members.join(reverse_pairs, ["branch", "block"]))
    )


def assign_cross_cluster_tiles(memberships: DataFrame, blocks: DataFrame) -> DataFrame:
    """Like ``assign_all_pair_tiles``, but skip pairs in one cluster (non-null ``clan``). No block may mix clusters."""
    members = _join_blocks(memberships, blocks, "clan")
    targets = members.selectExpr(
        "branch", "clan AS other_clan", "block AS other"
    ).distinct()
    clusters = targets.drop("other").distinct()
    probes = lookup_join(members, clusters, ["branch"], "inner").where(
        "nvl(clan != other_clan, true)"
    )
    return _build_tile_assignments(
        lookup_join(
            probes, targets, ["branch", "other_clan"], "inner", match_nulls=True
        )
    )


def _join_blocks(df: DataFrame, blocks: DataFrame, *extra_cols: str) -> DataFrame:
    return materialize(
        df.select("node", "branch").join(
            blocks.select("node", "block", *extra_cols), "node"
        ),
        "placed",
    )


def _build_tile_assignments(block_pairs: DataFrame) -> DataFrame:
    tile_key = (
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )
    return materialize(
        block_pairs.selectExpr("node", "block", *tile_key).distinct(), "visits"
    )
