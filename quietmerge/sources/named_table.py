"""Write effective changes to a regular partitioned Spark catalog table that is queried by name.

A write stages the new contents of each affected partition in a folder under the table location,
records a commit plan, and then updates the partition locations in the catalog. Other partitions
keep their files, and no existing file is modified or deleted. Each partition is swapped atomically.
If a run fails between two partitions, the next run completes the pending commit first.

The catalog is not transactional, so a table must have only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.errors import SpecError
from quietmerge.functions.names import column, quoted, sql_string_literal
from quietmerge.operators.constraints import require_not_null
from quietmerge.operators.keyed import DELETE, INSERT, KeyedTable, Mutation
from quietmerge.operators.skew import join_on_keys
from quietmerge.sources.files import StagingFolder, Folder
from quietmerge.sources.manifest import MAX_PARTITIONS
from quietmerge.sources.scratch import collect_bounded, materialize
from quietmerge.sources.targets import load_keyed
from quietmerge.spec import TableSpec

WRITES_FOLDER = "_writes"

# Partition values that Spark's catalog would read back as null.
UNSUPPORTED_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")

_PARTITION_COLUMN = "qm_part"
_PLAN = "plan"
_DONE_MARKER = "done"


@dataclass(frozen=True)
class CatalogTable:
    """A partitioned Spark catalog table, as of the time it was opened."""

    keyed: KeyedTable
    partition_by: Sequence[str]
    location: str
    file_format: str
    options: Mapping[str, str]

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, spec: TableSpec | None
    ) -> CatalogTable:
        """Open a table by name and complete any interrupted commit.

        Raises:
            MissingTableError: The table does not exist in the catalog.
            MissingKeyError: ``spec`` declares no key.
            SpecError: The table is unpartitioned, bucketed or in a Hive format.
        """
        keyed = load_keyed(spark, name, spec)
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        partition_by = metadata.get("partition_columns")
        file_format = metadata.get("provider")
        if not partition_by or "num_buckets" in metadata or file_format == "hive":
            raise SpecError(
                f"{name} is not a partitioned, unbucketed table of a Spark data source"
            )
        options = metadata.get("storage_properties", {})
        table = cls(keyed, partition_by, metadata["location"], file_format, options)
        for write_id in table._writes.names():
            table._switch_to(Folder(spark, f"{table._writes.path}/{write_id}"))
        return table

    def write(self, mutation: Mutation) -> DataFrame:
        """Write and return the effective changes of a mutation on ``keyed``.

        Raises:
            NullViolationError: A written row has a null in a required column.
            SpecError: A written row has a partition value that the catalog does not support.
        """
        changes = materialize(mutation.changes)
        spec = self.keyed.spec
        require_not_null(Mutation(self.keyed, changes))
        new_rows = changes.where(F.col("op") != DELETE).select("new.*")
        old_rows = changes.where(F.col("op") != INSERT).select("old.*")
        partition_values = (
            new_rows.union(old_rows).select(self._part(), self._values()).distinct()
        )
        if not (
            affected_partitions := dict(
                collect_bounded(partition_values, MAX_PARTITIONS, "partitions")
            )
        ):
            return changes
        clauses = {
            partition: self._clause(values)
            for partition, values in affected_partitions.items()
        }

        existing_rows = self.keyed.rows.where(self._part().isin(*affected_partitions))
        unchanged_rows = join_on_keys(
            existing_rows, old_rows, spec.keys, "left_anti", spec.nullable_keys
        )
        with StagingFolder(
            self._writes.spark, self._writes.path, "write"
        ).discarded_on_error() as staging:
            rows = new_rows.unionByName(unchanged_rows).withColumn(
                _PARTITION_COLUMN, self._part()
            )
            rows = rows.drop(*self.partition_by).hint("rebalance", _PARTITION_COLUMN)
            rows.write.save(
                f"{staging.path}/rows",
                self.file_format,
                None,
                _PARTITION_COLUMN,
                **self.options,
            )
            plan_folder = StagingFolder(staging.spark, staging.path)
            plan_folder.write_text("partitions.json", json.dumps(clauses))
        plan_folder.publish_as(_PLAN)
        self._switch_to(staging)
        return changes

    @property
    def _writes(self) -> Folder:
        return Folder(self.keyed.rows.sparkSession, f"{self.location}/{WRITES_FOLDER}")

    def _values(self) -> Column:
        return F.array(*(column(name).cast("string") for name in self.partition_by))

    def _part(self) -> Column:
        """Return a row's partition name. It uses only partition columns, so pruning applies."""
        return F.md5(F.to_json(self._values()))

    def _clause(self, values: Sequence[str | None]) -> str:
        if set(values) & set(UNSUPPORTED_PARTITION_VALUES):
            raise SpecError(
                f"{self.keyed.name} cannot tell the partition {values} from null"
            )
        literals = (
            "NULL" if value is None else sql_string_literal(value) for value in values
        )
        pairs = (
            f"{quoted(name)} = {literal}"
            for name, literal in zip(self.partition_by, literals)
        )
        return f"PARTITION ({', '.join(pairs)})"

    def _switch_to(self, write_folder: Folder) -> None:
        """Apply a write's pending commit plan, if any. This operation is idempotent."""
        if write_folder.exists(_DONE_MARKER) or not write_folder.exists(_PLAN):
            return
        for partition, clause in json.loads(
            write_folder.read_text(f"{_PLAN}/partitions.json")
        ).items():
            folder = Folder(
                write_folder.spark,
                f"{write_folder.path}/rows/{_PARTITION_COLUMN}={partition}",
            )
            self._repoint(clause, folder)
        write_folder.spark.catalog.refreshTable(self.keyed.name)
        write_folder.write_text(_DONE_MARKER, "")

    def _repoint(self, clause: str, folder: Folder) -> None:
        alter_table = f"ALTER TABLE {self.keyed.name}"
        location = f"LOCATION {sql_string_literal(folder.path)}"
        folder.spark.sql(f"{alter_table} ADD IF NOT EXISTS {clause} {location}")
        folder.spark.sql(f"{alter_table} {clause} SET {location}")
        if not folder.names():
            # DROP may also delete the partition location, which is now this write's empty folder.
            folder.spark.sql(f"{alter_table} DROP {clause}")
