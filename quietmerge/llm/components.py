"""Distributed connected components using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.sources.scratch import materialize, materialize_steps


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    The first two columns of ``pairs_df`` are the edge endpoints. In each iteration a node selects
    its smallest neighbour as its parent, moves its other edges to that parent, and shortcuts to its
    grandparent, as in Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components" (2019). The edge count never grows, and paths halve until every component is a star.

    To handle skew from high-degree nodes, edges are pre-aggregated to find parents, and both sides
    of each join are materialized so that Spark can split skewed partitions. Every iteration is
    written to shared storage.
    """

    def contract_graph() -> DataFrame:
        edges_df = materialize(
            _select_edges(pairs_df, pairs_df[0], pairs_df[1]).distinct()
        )
        while True:
            parents_df = materialize(
                edges_df.groupBy("node").agg(F.min("lower").alias("component"))
            )
            joined_df = with_component(
                edges_df.join(parents_df, "node"), parents_df, "lower", "onward"
            )
            is_parent_edge = F.col("lower") == F.col("component")
            src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("component"))
            is_changed = ~is_parent_edge | (F.col("onward") != F.col("lower"))
            edges_df = materialize(
                _select_edges(
                    joined_df, src, F.col("onward"), is_changed.alias("moved")
                )
            )
            if edges_df.where("moved").isEmpty():
                return parents_df

    return materialize_steps(pairs_df.sparkSession, contract_graph)


def with_component(
    rows: DataFrame, components_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component ID of the node in ``node_col``."""
    labels_df = components_df.select(
        F.col("node").alias(node_col), F.col("component").alias(output_col)
    )
    return rows.join(labels_df, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _select_edges(
    rows: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    return rows.where(src != dst).select(*endpoints, *extra_cols)
