"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.operators.skew import bounded_lookup_join
from quadrat.workspace import as_table, materialise, create_small_df

MAX_DRIVER_EDGES = 20_000


def with_component(
    nodes: DataFrame,
    key: str,
    edges: DataFrame,
    remainder_links: int = MAX_DRIVER_EDGES,
) -> DataFrame:
    """Add ``component``, the minimum ``key`` in each node's connected component.

    ``edges`` has two key columns and is undirected. Each iteration merges every node into a nearby
    one chosen by a new random ordering. This contracts both chains and stars, so the iteration
    count is logarithmic in a component's size rather than linear in its diameter. Each iteration is
    written to the shared directory. Once at most ``remainder_links`` edges remain, they are
    resolved on the driver in one step to avoid several nearly empty iterations.
    """
    merges: list[tuple[DataFrame, int]] = []
    edges = as_table(_deduplicate_edges(edges))
    edge_count = edges.count()
    while not merges or edge_count > remainder_links:
        merge = (
            _find_merge_targets(edges, edge_count, seed=len(merges)),
            2 * edge_count,
        )
        merges.append(merge)
        edges = as_table(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", *merge), "b", *merge)
            )
        )
        edge_count = edges.count()
    roots = create_small_df(
        nodes.sparkSession, _find_roots(edges.collect()), "node long, target long"
    )
    merges.append((roots, 2 * edge_count))

    (labels, max_nodes), *later_merges = merges
    labels = labels.toDF(key, "label")
    for merge in later_merges:
        labels = _relabel_nodes(labels, "label", *merge)
    labels = materialise(labels)
    min_keys = labels.groupBy("label").agg(F.min(key).alias("component"))
    components = bounded_lookup_join(labels, min_keys, ["label"], max_nodes).drop(
        "label"
    )
    return nodes.join(components, key, "left").withColumn(
        "component", F.coalesce("component", key)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()


def _find_merge_targets(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Choose a merge ``target`` for each ``node`` that has an edge.

    The target is the node's minimum-hash neighbour or that neighbour's own minimum-hash neighbour,
    whichever has the lower hash.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_neighbours = materialise(
        directed_edges.groupBy("node").agg(
            F.expr(f"min_by(other, xxhash64({seed}, other)) AS target")
        )
    )
    hops = min_neighbours.selectExpr(
        "node AS origin", "target AS near", "target AS far"
    )
    target_sql = f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far)"
    return as_table(
        _relabel_nodes(hops, "far", min_neighbours, 2 * edge_count).selectExpr(
            "origin AS node", f"{target_sql} AS target"
        )
    )


def _relabel_nodes(
    df: DataFrame, column: str, targets: DataFrame, max_nodes: int
) -> DataFrame:
    """Replace each node in ``column`` with its target, leaving unmapped nodes unchanged."""
    joined = bounded_lookup_join(
        df, targets.toDF(column, "_target"), [column], max_nodes, "left"
    )
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)


def _find_roots(edges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Return ``(node, root)`` pairs for a small edge list using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return [(node, find_root(node)) for node in parent]
