"""Operators for self-referencing parent-child tables with no enforced foreign key.

Ancestor paths are resolved by pointer doubling: in each iteration every row jumps to its target's
target, so a chain of a million edges takes twenty iterations. Resolved rows leave the frontier, and
each iteration is checkpointed to shared storage. A parent with a very large number of descendants
is a hot key, and ``lookup`` handles the resulting skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quietmerge.functions.names import column, columns
from quietmerge.operators.inserts import assign_identity
from quietmerge.operators.keyed import KeyedTable
from quietmerge.operators.skew import DEFAULT_MIN_CHUNK_ROWS, lookup
from quietmerge.sources.scratch import materialize

THREAD = "thread"
ORPHAN = "orphan"
CYCLE = "cycle"

# With a small frontier, startup overhead dominates, so each iteration makes several jumps.
SMALL_FRONTIER_THRESHOLD = DEFAULT_MIN_CHUNK_ROWS
SMALL_FRONTIER_JUMPS = 3

_MARKED = "marked"


def find_roots(rows: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return each key's ``root``, its ``depth`` in edges, and the ``kind`` of root.

    A ``thread`` root has no parent, and an ``orphan`` root has a parent that is not in the table. A
    path that enters a ``cycle``, such as a self-reference, ends at the smallest key in the cycle.
    """
    initial_paths = _init_paths(
        rows.select(column(key_col).alias("node"), column(parent_col).alias("parent"))
    )
    resolved, cyclic_paths = _traverse_ancestors(initial_paths, until_cycles_known=True)
    if cyclic_paths is not None:
        # Once a cycle is fully traversed, only its smallest node is its own smallest ancestor.
        is_root = F.col("lowest") == F.col("node")
        rooted_paths = cyclic_paths.select(
            "node", "parent", F.when(is_root, CYCLE).alias("stop")
        )
        resolved = resolved.union(_traverse_ancestors(rooted_paths)[0])
    return resolved.toDF(key_col, "root", "depth", "kind")


def find_descendants(
    rows: DataFrame, key_col: str, parent_col: str, marked: DataFrame
) -> DataFrame:
    """Find the rows whose key is in ``marked``, and all their descendants.

    Returns the key, the nearest marked ``ancestor``, which may be the row itself, and the
    ``distance`` to it in edges.
    """
    edges = rows.select(
        column(key_col).alias("node"), column(parent_col).alias("parent")
    )
    marked_nodes = marked.select(
        column(key_col).alias("node"), F.lit(_MARKED).alias("mark")
    ).distinct()
    initial_paths = _init_paths(edges).join(marked_nodes, "node", "left")
    resolved, _ = _traverse_ancestors(
        initial_paths.withColumn("stop", F.coalesce("mark", "stop"))
    )
    return (
        resolved.where(F.col("stop") == _MARKED)
        .drop("stop")
        .toDF(key_col, "ancestor", "distance")
    )


def renumber_threads(
    target: KeyedTable, drafts: DataFrame, parent_col: str, position_col: str
) -> DataFrame:
    """Assign identity values to new rows and remap the parent references between them.

    Args:
        target: A table whose only key is its identity column.
        drafts: The new rows, whose key column holds a draft id or a placeholder.
        parent_col: The column that references a row's parent.
        position_col: The column that orders identity assignment. If several rows share a draft id,
            the first is used as the parent.

    Returns:
        The rows ready to insert with ``keep_identity``, plus their ``draft_id`` and ``link`` type:
        the first match among ``none``, ``stored``, ``new`` and ``dangling``.
    """
    (key_col,) = target.keys
    numbered = assign_identity(
        target, drafts.withColumn("draft_id", column(key_col)), [position_col]
    )
    new_ids = numbered.groupBy(F.col("draft_id").alias(parent_col)).agg(
        F.min_by(column(key_col), column(position_col)).alias("_qm_new_id")
    )
    stored_ids = target.rows.select(
        column(key_col).alias(parent_col), F.lit(True).alias("_qm_stored")
    )
    joined = lookup(
        numbered, new_ids.join(stored_ids, [parent_col], "full"), [parent_col]
    )
    link_type = (
        F.when(column(parent_col).isNull(), "none")
        .when(F.col("_qm_stored"), "stored")
        .when(F.col("_qm_new_id").isNotNull(), "new")
        .otherwise("dangling")
    )
    remapped_parent = F.when(link_type == "new", F.col("_qm_new_id")).otherwise(
        column(parent_col)
    )
    return joined.withColumns({parent_col: remapped_parent, "link": link_type}).select(
        *columns(numbered.columns), "link"
    )


def _init_paths(edges: DataFrame) -> DataFrame:
    """Add ``stop`` to ``edges``: the reason traversal ends at the node, or null if it continues."""
    parent = F.col("parent")
    stored_nodes = edges.select(
        F.col("node").alias("parent"), F.lit(True).alias("is_stored")
    )
    children = lookup(edges.where(parent.isNotNull()), stored_nodes, ["parent"])
    return children.select(
        "node", parent, F.when(F.col("is_stored").isNull(), ORPHAN).alias("stop")
    ).union(edges.where(parent.isNull()).select("node", parent, F.lit(THREAD)))


def _traverse_ancestors(
    initial_paths: DataFrame, until_cycles_known: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Follow each node's parent pointers to the first node with a non-null ``stop``.

    Returns:
        The resolved paths as (node, target, distance, stop), and the paths that enter a cycle, if
        any. With ``until_cycles_known``, the latter hold their smallest ancestor in ``lowest``.
    """
    is_resolved = F.col("stop").isNotNull()
    paths, frontier_size, _ = _checkpoint_paths(
        initial_paths.select(
            "node",
            "parent",
            F.when(is_resolved, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("target"),
            F.when(is_resolved, 0).otherwise(1).cast("long").alias("distance"),
            "stop",
            F.col("parent").alias("lowest"),
            F.lit(True).alias("advanced"),
        )
    )
    resolved_batches = [paths.where(is_resolved)]
    made_progress = True
    # Each iteration resolves the path nearest to a stop, so if none resolves, the rest are cyclic.
    while frontier_size and made_progress:
        frontier = paths.where(~is_resolved)
        all_paths = reduce(DataFrame.union, resolved_batches, frontier)
        extended = frontier.withColumn("advanced", F.lit(False))
        for _ in range(
            SMALL_FRONTIER_JUMPS if frontier_size <= SMALL_FRONTIER_THRESHOLD else 1
        ):
            extended = _extend_paths(
                extended, all_paths, frontier_size, until_cycles_known
            )
        paths, frontier_size, made_progress = _checkpoint_paths(extended)
        resolved_batches.append(paths.where(is_resolved))
    resolved = reduce(DataFrame.union, resolved_batches).select(
        "node", "target", "distance", "stop"
    )
    return resolved, paths.where(~is_resolved) if frontier_size else None


def _extend_paths(
    paths: DataFrame, all_paths: DataFrame, path_count: int, track_lowest: bool
) -> DataFrame:
    """Extend each path by appending the path that starts at its target."""
    path_struct = "struct(target, distance, stop, lowest)"
    continuations = all_paths.selectExpr("node AS target", f"{path_struct} AS onward")
    reaches_lower_node = "onward.lowest < lowest" if track_lowest else "false"
    return lookup(
        paths, continuations, ["target"], "inner", row_count=path_count
    ).selectExpr(
        "node",
        "parent",
        "onward.target",
        "distance + onward.distance AS distance",
        "onward.stop",
        "least(lowest, onward.lowest) AS lowest",
        f"advanced OR onward.stop IS NOT NULL OR {reaches_lower_node} AS advanced",
    )


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, int, bool]:
    """Materialize ``paths``; also return the unresolved count and whether any path advanced."""
    observation = Observation()
    metrics = F.count_if(F.col("stop").isNull()).alias("open"), F.count_if(
        "advanced"
    ).alias("moved")
    checkpointed = materialize(paths.observe(observation, *metrics).drop("advanced"))
    return checkpointed, observation.get["open"], observation.get["moved"] > 0
