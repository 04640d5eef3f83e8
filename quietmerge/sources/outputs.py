"""Append-only Parquet folders for quarantined records, audit trails and feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quietmerge.sources.files import StagingFolder, Folder
from quietmerge.sources.scratch import create_literal_df


class OutputFolder:
    """An output folder that appends each batch atomically and at most once per batch ID.

    Data is plain Parquet, partitioned by ``batch``, so other jobs can read or stream it directly.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch has already been written."""
        return self._folder.exists(f"batch={batch_id}")

    def append(self, rows: DataFrame, batch_id: str | None = None) -> bool:
        """Append ``rows`` unless ``batch_id`` already exists. Return whether they were written."""
        batch_id = batch_id or uuid.uuid4().hex
        if self.holds(batch_id):
            return False
        with StagingFolder(
            self._folder.spark, self._folder.path
        ).discarded_on_error() as staging:
            rows.write.mode("append").parquet(staging.path)
        return staging.publish_as(f"batch={batch_id}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all batches. If there are none and ``schema`` is given, the result is empty."""
        spark = self._folder.spark
        reader = self._folder.spark.read
        if schema is not None:
            if not self._folder.exists():
                return create_literal_df(spark, [], schema)
            reader = reader.schema(schema)
        return reader.parquet(self._folder.path, recursiveFileLookup=True)
