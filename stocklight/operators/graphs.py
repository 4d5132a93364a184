"""Root finding and connected components for graphs of any depth, in O(log depth) iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from stocklight.operators.joins import HOT_KEY_ROW_THRESHOLD, skew_join, union_by_name
from stocklight.storage import MaterializedFrame


def trace_roots(
    nodes: DataFrame,
    sum_columns: Sequence[str] = (),
    hub_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Find the root of every ``node`` by pointer doubling on ``parent``.

    ``nodes`` has one row per node; ``parent`` is null or another node. The result has ``node``, ``root``, ``depth``
    and each of ``sum_columns`` summed over the node and its descendants. All columns except ``node`` are null for a
    node that is part of a cycle or leads into one.

    After iteration k, a node points to its ancestor 2**k levels up, or is finished because its root is closer. Depths
    in a tree are contiguous, so if an iteration finishes no node, only cycles remain. An ancestor referenced by more
    than ``hub_rows`` nodes is treated as a hot key, so those nodes are never shuffled into a single task.
    """
    is_root = col("parent").isNull()
    initial_state = nodes.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("finished"),
        *sum_columns,
    )
    state = MaterializedFrame(initial_state)
    previous_active_count = None
    while (active_count := state.frame.filter(~col("finished")).count()) not in (
        0,
        previous_active_count,
    ):
        previous = state
        state = MaterializedFrame(
            _pointer_doubling_step(state.frame, sum_columns, active_count, hub_rows)
        )
        previous.discard()
        previous_active_count = active_count
    output_columns = {
        "root": "ancestor",
        "depth": "depth",
        **{name: name for name in sum_columns},
    }
    return state.frame.select(
        "node",
        *[
            when(col("finished"), col(source)).alias(name)
            for name, source in output_columns.items()
        ],
    )


def connected_components(
    edge_list: DataFrame, hub_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Label each ``node`` of an undirected, two-column ``edge_list`` with the smallest node in its ``component``.

    Each node takes its smallest neighbor as its parent if that neighbor is smaller. The resulting trees are contracted
    into their roots, and edges between trees go into the next iteration. To avoid skew, neighbors are aggregated and
    the edges of a node with more than ``hub_rows`` edges are joined without a shuffle. Self-loops are ignored.
    """
    edges = _materialize_distinct_edges(edge_list)
    levels = []
    while edge_count := edges.frame.count():
        parent_candidates = union_by_name(
            [
                edges.frame.selectExpr("high AS node", "low AS parent"),
                edges.frame.selectExpr("low AS node"),
            ]
        )
        forest = parent_candidates.groupBy("node").agg(F.min("parent").alias("parent"))
        roots = trace_roots(forest, hub_rows=hub_rows).select("node", "root")
        levels.append((roots, 2 * edge_count))
        contracted = edges.frame
        for endpoint_column, root_column in (("low", "one"), ("high", "other")):
            contracted = skew_join(
                contracted,
                roots.toDF(endpoint_column, root_column),
                [endpoint_column],
                edge_count,
                hub_rows=hub_rows,
            )
        previous = edges
        edges = _materialize_distinct_edges(contracted.select("one", "other"))
        previous.discard()

    labels = levels.pop()[0] if levels else edges.frame.toDF("node", "root")
    for roots, max_nodes in reversed(levels):
        relabeled = skew_join(
            roots,
            labels.toDF("root", "final_root"),
            ["root"],
            max_nodes,
            "left",
            hub_rows,
        )
        labels = relabeled.select("node", coalesce("final_root", "root").alias("root"))
    return labels.toDF("node", "component")


def _pointer_doubling_step(
    state: DataFrame, sum_columns: Sequence[str], active_count: int, hub_rows: int
) -> DataFrame:
    """Replace each unfinished node's pointer with its ancestor's, and add its partial sums to that ancestor."""
    active = state.filter(~col("finished"))
    node = col("node").cast(state.schema["ancestor"].dataType)
    ancestors = state.select(node, "ancestor", "depth", "finished").toDF(
        "ancestor", "next", "further", "arrived"
    )
    advanced = skew_join(
        active, ancestors, ["ancestor"], active_count, hub_rows=hub_rows
    ).selectExpr(
        "node",
        "next AS ancestor",
        "depth + further AS depth",
        "arrived AS finished",
        *sum_columns,
    )
    next_state = state.filter("finished").unionByName(advanced)
    if not sum_columns:
        return next_state
    contributions = active.groupBy(col("ancestor").alias("node")).agg(
        *[F.sum(c).alias(f"_more_{c}") for c in sum_columns]
    )
    updated_sums = {
        c: coalesce(col(c) + col(f"_more_{c}"), c).cast(state.schema[c].dataType)
        for c in sum_columns
    }
    return (
        next_state.join(contributions, "node", "left")
        .withColumns(updated_sums)
        .select(*state.columns)
    )


def _materialize_distinct_edges(edge_list: DataFrame) -> MaterializedFrame:
    src, dst = map(col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        least(src, dst).alias("low"), greatest(src, dst).alias("high")
    )
    return MaterializedFrame(edges.distinct())
