"""Read incoming files from inbox folders, and restore archived deliveries to them.

A CSV delivery is a file or folder with a timestamp in its name, such as ``20240301T040000.csv`` or
``delivery=20240301T040000/``. It must appear atomically, for example through a rename.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.sources.csv_records import quote_if_malformed
from quietmerge.sources.files import StagingFolder, Folder

_PATH_TIMESTAMP_PATTERN = r"([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?)[^/]*(?:/[^/]*)?\z"
_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"


def read_csv_lines(
    spark: SparkSession, inbox: str, *, streaming: bool = False
) -> DataFrame:
    """Read the lines of all CSV deliveries in ``inbox`` as input for ``csv_records.join_lines``.

    Filtering on ``delivered_at`` prunes the files of other deliveries.
    """
    reader = spark.readStream if streaming else spark.read
    file_path = F.col("_metadata.file_path")
    return reader.text(inbox, lineSep="\n", recursiveFileLookup=True).select(
        _parse_delivery_time(file_path).alias("delivered_at"),
        file_path.alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(inbox, recursiveFileLookup=True)


def write_csv_deliveries(records: DataFrame, inbox: str) -> None:
    """Restore archived records to an inbox as their original CSV deliveries.

    ``records`` has the columns ``delivered_at``, ``line_no`` and ``csv_text``. No job may read the
    inbox during the write.
    """
    delivery_name = F.translate(F.col("delivered_at").cast("string"), " -:", "T")
    (
        records.withColumn("delivery", delivery_name)
        .repartitionByRange("delivery", "line_no")
        .sortWithinPartitions("delivery", "line_no")
        .select(quote_if_malformed(F.col("csv_text")).alias("record"), "delivery")
        .write.mode("append")
        .partitionBy("delivery")
        .text(inbox)
    )


def write_delivery_file(lines: DataFrame, inbox: str, delivered_at: datetime) -> None:
    """Rebuild the original delivery file from archived lines (``line_no`` and ``line_text``).

    Malformed lines are not repaired. Line ranges are sorted and written in parallel; only the final
    concatenation is serial. The delivery is published atomically and never overwrites another.
    """
    spark = lines.sparkSession
    delivery_name = format_delivery_time(delivered_at)
    sorted_lines = lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
    with StagingFolder(spark, inbox).discarded_on_error() as staging:
        parts_folder = Folder(spark, f"{staging.path}/parts")
        sorted_lines.select("line_text").write.text(
            parts_folder.path, compression="none", lineSep="\n"
        )
        part_names = sorted(
            parts_folder.names(), key=lambda name: int(name.split("-")[1])
        )
        staging.concatenate("lines.csv", parts_folder, part_names)
        staging.discard("parts")
    if not staging.publish_as(delivery_name):
        raise FileExistsError(f"{inbox}/{delivery_name} has been delivered already")


def format_delivery_time(delivered_at: datetime) -> str:
    """Format a delivery timestamp as a folder name."""
    return delivered_at.isoformat().replace("-", "").replace(":", "")


def _parse_delivery_time(file_path: Column) -> Column:
    time_str = F.regexp_extract(file_path, _PATH_TIMESTAMP_PATTERN, 1)
    missing_time_error = F.raise_error(
        F.concat(F.lit("no delivery time in the name of "), file_path)
    )
    return F.to_timestamp_ntz(
        F.when(time_str == "", missing_time_error).otherwise(time_str),
        F.lit(_TIME_FORMAT),
    )
