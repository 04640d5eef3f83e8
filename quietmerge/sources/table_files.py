"""Spark jobs that write and read the Parquet files of a stored table.

Manifest metrics, such as row counts and affected partitions, are observed in the last stage of each
write, so they need no extra pass and a retried task is counted only once.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.errors import NullViolationError
from quietmerge.functions.names import alias_columns, any_null, columns
from quietmerge.operators.constraints import find_null_violations
from quietmerge.operators.inserts import last_assigned_identity
from quietmerge.operators.keyed import DELETE, INSERT, SKIP, UNTOUCHED, UPDATE, Mutation
from quietmerge.session import default_setting
from quietmerge.sources.manifest import PARTITION_COLUMN, Manifest
from quietmerge.sources.scratch import create_literal_df
from quietmerge.spec import TableSpec

_COUNTED_ACTIONS = (INSERT, UPDATE, DELETE, SKIP)

# Estimated hash table overhead per value.
_BYTES_PER_FIELD = 32

# Opening a small file costs more than writing it, so small partitions should use every core too.
_MIN_PARTITION_SIZE_SETTING = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "1k",
)
# Listing up to this many folders on the driver is faster than starting a Spark job to list them.
_PARALLEL_LISTING_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold",
    "128",
)


@dataclass(frozen=True)
class ChangeSummary:
    """Summary metrics for a statement's changes.

    Attributes:
        counts: The number of rows inserted, updated, deleted and skipped.
        losing: The partitions in which an existing row is updated or deleted.
        gaining: The partitions that receive an inserted or updated row.
        outdated_key_bytes: The estimated in-memory size of the keys of updated and deleted rows.
    """

    counts: Mapping[str, int]
    losing: frozenset[str]
    gaining: frozenset[str]
    outdated_key_bytes: int


@dataclass(frozen=True)
class WriteStats:
    """Metrics from ``write_rows``: partitions written, row count and identity high-water mark."""

    partitions: Collection[str]
    count: int
    last_identity: int | None


def change_feed_schema(row_schema: StructType) -> StructType:
    """Return the change feed schema for a table with the given row schema."""
    schema = StructType().add("version", "long").add("op", "string")
    return schema.add("old", row_schema).add("new", row_schema)


def write_changes(mutation: Mutation, base: Manifest, folder: str) -> ChangeSummary:
    """Write a statement's effective changes against the ``base`` version to ``folder``."""
    op = F.col("op")
    old = F.col("old")
    new = F.col("new")
    is_written = op.isin(INSERT, UPDATE)
    is_removed = op.isin(UPDATE, DELETE)
    key_text = F.concat_ws("", *(old[key].cast("string") for key in base.spec.keys))
    key_bytes = F.octet_length(key_text) + _BYTES_PER_FIELD * len(base.spec.keys)
    metrics = {
        **{name: F.count_if(op == name) for name in _COUNTED_ACTIONS},
        "losing": F.collect_set(
            F.when(is_removed, base.layout.partition(base.schema, old))
        ),
        "gaining": F.collect_set(
            F.when(is_written, base.layout.partition(base.schema, new))
        ),
        "key_bytes": F.sum(F.when(is_removed, key_bytes)),
        "incomplete": F.count_if(
            is_written & any_null(new[name] for name in base.spec.required)
        ),
    }
    observation = Observation()
    (
        mutation.classified.where(op != UNTOUCHED)
        # Most rows are skipped and only need counting, so null their structs to avoid copying them.
        .withColumns({"old": F.when(op != SKIP, old), "new": F.when(op != SKIP, new)})
        .observe(observation, *alias_columns(metrics))
        .where(op != SKIP)
        .select(F.lit(base.version + 1).cast("long").alias("version"), op, old, new)
        .write.parquet(f"{folder}/changes")
    )
    observed = observation.get
    if observed["incomplete"]:
        raise _build_null_violation_error(
            mutation.classified.where(is_written).select("new.*"), base.spec
        )
    counts = {name: observed[name] for name in _COUNTED_ACTIONS}
    with_removals = frozenset(observed["losing"])
    with_additions = frozenset(observed["gaining"])
    return ChangeSummary(
        counts, with_removals, with_additions, observed["key_bytes"] or 0
    )


def write_rows(
    rows: DataFrame,
    manifest: Manifest,
    folder: str,
    colocated_df: DataFrame | None = None,
) -> WriteStats:
    """Write rows to ``folder``, sorted by key.

    ``colocated_df`` holds additional rows that are already grouped by partition and need no shuffle.
    """
    metrics = {
        "partitions": F.collect_set(PARTITION_COLUMN),
        "rows": F.count("*"),
        "incomplete": F.count_if(any_null(manifest.spec.required)),
    }
    if manifest.spec.identity:
        metrics["last_identity"] = last_assigned_identity(manifest.spec.identity)
    partition = manifest.layout.partition(manifest.schema)
    is_partitioned = bool(manifest.layout.columns)
    # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
    rebalance_cols = [PARTITION_COLUMN] if is_partitioned else []
    output_df = rows.withColumn(PARTITION_COLUMN, partition).hint(
        "rebalance", *rebalance_cols
    )
    if colocated_df is not None:
        output_df = output_df.unionByName(
            colocated_df.withColumn(PARTITION_COLUMN, partition)
        )
    observation = Observation()
    spark = rows.sparkSession
    with (
        default_setting(spark, *_MIN_PARTITION_SIZE_SETTING)
        if is_partitioned
        else nullcontext()
    ):
        (
            output_df.observe(observation, *alias_columns(metrics))
            .sortWithinPartitions(PARTITION_COLUMN, *columns(manifest.spec.keys))
            .write.partitionBy(PARTITION_COLUMN)
            .parquet(f"{folder}/rows")
        )
    observed = observation.get
    if observed["incomplete"]:
        raise _build_null_violation_error(rows, manifest.spec)
    return WriteStats(
        list(observed["partitions"]), observed["rows"], observed.get("last_identity")
    )


def read_folders(
    spark: SparkSession, root: str, folders: Collection[str], schema: StructType
) -> DataFrame:
    """Read the Parquet files in the given folders under ``root``."""
    if not folders:
        return create_literal_df(spark, [], schema)
    paths = (f"{root}/{folder}" for folder in folders)
    with default_setting(spark, *_PARALLEL_LISTING_SETTING):
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _build_null_violation_error(rows: DataFrame, spec: TableSpec) -> NullViolationError:
    message = (
        f"the write would put nulls into the required columns {list(spec.required)}"
    )
    return NullViolationError(
        message, find_null_violations(rows, spec.required, spec.keys)
    )
