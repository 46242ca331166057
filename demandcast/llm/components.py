"""Connected components of an edge list, computed by randomized contraction.

Reference: Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import salted_left_join, write_and_reload
from demandcast.operators.skew import salted_lookup

# Joins are salted for the highest-degree nodes that have at least this many edges.
_HUB_DEGREE_THRESHOLD = 10_000
_MAX_HUBS = 100


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return write_and_reload(canonical_edges.distinct(), "links")


@dataclass(frozen=True)
class _ContractionPass:
    """``moves`` maps each connected node to its ``target``; ``hubs`` holds high-degree node hashes."""

    moves: DataFrame
    hubs: list[int]

    @classmethod
    def over(cls, edges: DataFrame, seed: int) -> _ContractionPass:
        """Rank nodes randomly and map each to the lowest-ranked of itself and its neighbors."""

        def random_rank(node_col: str) -> Column:
            return F.struct(
                F.xxhash64(F.lit(seed), node_col).alias("draw"),
                F.col(node_col).alias("id"),
            )

        min_rank = F.least(random_rank("a"), random_rank("b"))
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_rank.alias("first")
        )
        target = F.min_by("first.id", "first.draw").alias("target")
        mapping_df = write_and_reload(
            endpoints.groupBy("node").agg(target, F.count("*").alias("links")), "moves"
        )
        hubs = (
            mapping_df.filter(F.col("links") >= _HUB_DEGREE_THRESHOLD)
            .orderBy(F.desc("links"))
            .limit(_MAX_HUBS)
        )
        hub_hashes = [key for (key,) in hubs.select(F.xxhash64("node")).collect()]
        return cls(mapping_df.drop("links"), hub_hashes)

    def follow(
        self, pairs: DataFrame, node_col: str, mapping_df: DataFrame
    ) -> DataFrame:
        """Remap this pass's nodes in ``pairs[node_col]`` via ``mapping_df``, keeping unmatched ones."""
        (other_col,) = set(pairs.columns) - {node_col}
        joined_df = salted_lookup(
            pairs, mapping_df.toDF(node_col, "moved"), [node_col], self.hubs, other_col
        )
        return joined_df.withColumn(node_col, F.coalesce("moved", node_col)).select(
            *pairs.columns
        )

    def contract(self, edges: DataFrame) -> DataFrame:
        return self.follow(self.follow(edges, "a", self.moves), "b", self.moves)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another in ``edges`` (a, b).

    ``component`` is the smallest reachable node ID. Each pass merges every node into a random
    neighbor, which shrinks any graph by a constant factor in expectation. Passes repeat until no
    edges remain, and each is materialized in the shared directory.
    """
    passes = []
    remaining_edges = _materialize_edges(edges)
    while not remaining_edges.isEmpty():
        passes.append(_ContractionPass.over(remaining_edges, len(passes)))
        remaining_edges = _materialize_edges(passes[-1].contract(remaining_edges))
    if not passes:
        return remaining_edges.toDF("node", "component")

    roots = passes.pop().moves
    for earlier_pass in reversed(passes):
        roots = earlier_pass.follow(earlier_pass.moves, "target", roots)
    roots = write_and_reload(roots, "roots")
    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    return salted_left_join(roots, component_ids, "target", "node").select(
        "node", "component"
    )
