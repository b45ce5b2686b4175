"""Self-join of a corpus on the Jaccard similarity of word shingles, using an LSH forest.

1. Texts with the same words collapse into one *node*, so a group of duplicates costs no more than a single text.
2. The forest's tries are split into *branches* (LSH buckets) at the prefix length that meets the target recall. A
   node that shares no branch has no candidate match, so its text is not needed again.
3. The remaining nodes are assigned to tiles of bounded size (see ``tiles``).
4. A task sorts its tile's tries, shortens prefixes until the target recall is met and verifies candidates exactly
   (see ``lsh_forest``). Candidate pairs never become rows, and verified pairs (*links*) do so only for ``pairs``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from emberlake.llm import tiles
from emberlake.llm.documents import row_key, select_rows_by_key, utf8_or_empty
from emberlake.llm.lsh_forest import LshForest, SimilarPairs
from emberlake.llm.tasks import annotate
from emberlake.operators.components import connected_components
from emberlake.operators.joins import lookup_join
from emberlake.runtime.scratch import release_materialized, materialize, scratch_scope


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for a similarity self-join.

    A text shorter than a shingle is treated as one shingle, so it matches only texts with the same words. Null, empty
    and blank texts are duplicates of each other. Every row counts as a document, even with a null or duplicate id.
    Other columns are ignored.
    """

    forest: LshForest
    id_column: str
    block_texts: int
    rows: DataFrame
    nodes: DataFrame
    leaves: DataFrame
    candidates: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        forest: LshForest = LshForest(),
        id_column: str = "doc_id",
        text_column: str = "text",
        block_texts: int = tiles.MAX_BLOCK_TEXTS,
    ) -> "JaccardJoin":
        """Index every row of ``docs`` in the forest, and fetch the texts of the nodes that share a branch."""
        texts = docs.select(
            row_key(id_column, text_column).alias("row_key"),
            utf8_or_empty(text_column).alias("text"),
        )
        rows = materialize(_with_signatures(texts, forest), "signatures")
        representative = F.min(
            struct("row_key", col("row").alias("node"), "words", "branches")
        ).alias("first")
        grouped = rows.groupBy("digest").agg(representative, count("*").alias("copies"))
        nodes = materialize(grouped.select("digest", "copies", "first.*"), "nodes")
        leaves = _shared_leaves(nodes)
        return cls(
            forest,
            id_column,
            block_texts,
            rows,
            nodes,
            leaves,
            _candidates(texts, nodes, leaves),
        )

    def membership(self) -> DataFrame:
        """Return each row's id and ``representative_id``, the smallest id among texts with the same words."""
        representatives = self.nodes.select(
            "digest", col("row_key.id").alias("representative_id")
        )
        members = lookup_join(
            self.rows.select("row_key", "digest"), representatives, ["digest"]
        )
        return members.select(
            col("row_key.id").alias(self.id_column), "representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and exact ``jaccard`` once for each similar pair of representatives."""

        def to_pair_columns(tile: pa.Table, links: SimilarPairs) -> dict:
            ids = tile["id"]
            return {
                "left_id": ids.take(links.left),
                "right_id": ids.take(links.right),
                "jaccard": links.jaccard,
            }

        id_type = self.candidates.schema["id"].dataType.simpleString()
        return self._verified(
            self._all_visits(),
            to_pair_columns,
            f"left_id {id_type}, right_id {id_type}, jaccard double",
        )

    def classes(self) -> DataFrame:
        """Return each row's id, ``class_id``, ``n_links``, ``class_size`` and ``kept``.

        A class is a connected component of the similarity graph, identified by its smallest id. Only that row
        is ``kept``. ``n_links`` counts the other documents similar to this one, including its duplicates.
        """
        classes = self._classes(self._linked(self._all_visits()))
        return classes.withColumn("row_key", col("row_key.id")).withColumnRenamed(
            "row_key", self.id_column
        )

    def kept_keys(self) -> DataFrame:
        """Return the ``row_key`` of each row that ``classes`` keeps, without counting links.

        Nodes already known to be connected are not compared, so a large cluster of near-duplicates takes linear time.
        """
        clusters = self._clans()
        node_groups = (
            self._homes()
            .join(clusters, "node", "left")
            .withColumn("home", expr("nvl(~clan, home)"))
        )
        edges = self._linked(
            tiles.assign_cross_cluster_tiles(
                self.leaves, tiles.pack(node_groups, self.block_texts)
            )
        )
        cluster_edges = clusters.selectExpr("node", "clan AS root", "0L AS partners")
        return (
            self._classes(edges.unionByName(cluster_edges))
            .where("kept")
            .select("row_key")
        )

    def _homes(self) -> DataFrame:
        return self.candidates.select("node", "words", "home")

    def _all_visits(self) -> DataFrame:
        return tiles.assign_all_pair_tiles(
            self.leaves, tiles.pack(self._homes(), self.block_texts)
        )

    def _clans(self) -> DataFrame:
        """Cluster nodes using only links to hubs. Return ``node`` and ``clan`` for clusters larger than a block."""
        with scratch_scope() as scope:
            oversized_groups = tiles.pack(self._homes(), self.block_texts).where(
                "crowded"
            )
            if oversized_groups.isEmpty():
                return self.nodes.selectExpr("node", "node AS clan").limit(0)
            edges = self._linked(tiles.assign_hub_tiles(self.leaves, oversized_groups))
            members = connected_components(edges.select("node", "root")).toDF(
                "node", "clan"
            )
            large_clusters = (
                members.groupBy("clan")
                .count()
                .where(col("count") > self.block_texts)
                .select("clan")
            )
            return scope.keep(
                materialize(
                    lookup_join(members, large_clusters, ["clan"], "inner"), "clans"
                )
            )

    def _linked(self, assignments: DataFrame) -> DataFrame:
        return materialize(
            self._verified(
                assignments,
                _summarize_tile_links,
                "node long, root long, partners long",
            ),
            "linked",
        )

    def _verified(
        self,
        assignments: DataFrame,
        to_columns: Callable[[pa.Table, SimilarPairs], dict],
        schema: str,
    ) -> DataFrame:
        forest = self.forest

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            blocks = tile["block"].to_numpy()
            is_single_block = tile["low_block"][0] == tile["high_block"][0]
            pair_mask = np.triu((blocks[:, None] != blocks) | is_single_block, 1)
            return pa.table(
                to_columns(tile, forest.links(tile["text"].to_pylist(), pair_mask))
            )

        tile_rows = lookup_join(
            assignments,
            self.candidates.select("node", "id", "copies", "text"),
            ["node"],
        )
        # Range partitioning balances row counts, whereas hash partitioning would give some tasks several full tiles.
        by_tile = tile_rows.repartitionByRange("low_block", "high_block").groupBy(
            "low_block", "high_block"
        )
        return by_tile.applyInArrow(verify_tile, schema)

    def _classes(self, edges: DataFrame) -> DataFrame:
        match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        components = connected_components(edges.select("node", "root")).join(
            match_counts, "node"
        )
        non_singletons = self.nodes.join(components, "node", "left").where(
            "copies > 1 OR component IS NOT NULL"
        )
        members = materialize(
            non_singletons.selectExpr(
                "digest",
                "copies",
                "struct(row_key, node) AS first",
                "nvl(component, node) AS component",
                "copies - 1 + nvl(partners, 0) AS n_links",
            ),
            "class-members",
        )
        classes = members.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("size")
        )
        by_digest = lookup_join(members, classes, ["component"]).select(
            "digest", "n_links", "keeper", "size"
        )
        return lookup_join(
            self.rows.select("row_key", "row", "digest"), by_digest, ["digest"]
        ).selectExpr(
            "row_key",
            "nvl(keeper.row_key, row_key).id AS class_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(size, 1) AS class_size",
            "nvl(keeper.node = row, true) AS kept",
        )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each ``JaccardJoin`` class, with all columns unchanged."""
    with scratch_scope() as scope:
        retained_keys = scope.keep(
            materialize(
                JaccardJoin.of(docs, forest, id_column, text_column).kept_keys(),
                "keepers",
            )
        )
    return select_rows_by_key(docs, retained_keys, id_column, text_column)


def _with_signatures(texts: DataFrame, forest: LshForest) -> DataFrame:
    def compute_signature(text: bytes) -> tuple:
        words = forest.words(text)
        return sha256(b" ".join(words)).digest(), len(words), forest.branches(words)

    signatures = annotate(
        texts,
        col("text"),
        compute_signature,
        "digest binary, words long, branches array<long>",
        ["row_key"],
    )
    return signatures.withColumn("row", monotonically_increasing_id())


def _shared_leaves(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared ``branch``, with the branch's smallest node id as ``first``."""
    leaves = nodes.select("node", explode("branches").alias("branch"))
    branches = leaves.groupBy("branch").agg(
        F.min("node").alias("first"), count("*").alias("leaves")
    )
    shared_branches = materialize(branches.where("leaves > 1").drop("leaves"), "forks")
    shared_leaves = materialize(
        lookup_join(leaves, shared_branches, ["branch"], "inner"), "leaves"
    )
    release_materialized(shared_branches)
    return shared_leaves


def _candidates(texts: DataFrame, nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return each node that shares a branch, with its text and the smallest node id on its branches as ``home``."""
    node_groups = leaves.groupBy("node").agg(F.min("first").alias("home"))
    candidate_nodes = nodes.select("row_key", "node", "words", "copies").join(
        node_groups, "node"
    )
    # Candidate keys grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    candidate_texts = texts.join(
        candidate_nodes.hint("shuffle_hash"), "row_key"
    ).dropDuplicates(["row_key"])
    return materialize(
        candidate_texts.withColumn("id", col("row_key.id")).drop("row_key"),
        "candidates",
    )


def _summarize_tile_links(tile: pa.Table, links: SimilarPairs) -> dict:
    """Return one row per linked node, with its number of matching documents and component ``root`` in this tile."""
    nodes = tile["node"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    src = np.concatenate([links.left, links.right])
    dst = np.concatenate([links.right, links.left])
    match_counts = np.zeros(len(nodes), np.int64)
    np.add.at(match_counts, src, doc_counts[dst])
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    has_matches = match_counts > 0
    return {
        "node": nodes[has_matches],
        "root": nodes[roots][has_matches],
        "partners": match_counts[has_matches],
    }
