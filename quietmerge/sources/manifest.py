"""JSON manifests that list the Parquet folders in each version of a table."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quietmerge.errors import ConcurrentWriteError, LimitError, SpecError
from quietmerge.operators.keyed import DELETE, INSERT
from quietmerge.sources.files import StagingFolder, Folder
from quietmerge.sources.layout import Layout
from quietmerge.spec import TableSpec

MAX_PARTITIONS = 200_000
PARTITION_COLUMN = "_qm_part"

_FILE_NAME = "manifest.json"

Progress = Mapping[str, Any]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a stored table.

    Attributes:
        version: The version number, starting at 0 with no gaps.
        schema: The table schema.
        spec: The column roles.
        layout: The partitioning scheme.
        partitions: Maps each non-empty partition to the IDs of the writes that contain its rows.
        row_count: The total number of rows across all partitions.
        progress: Checkpoint state of the jobs that write to the table. It is committed atomically
            with their rows, so they can resume exactly where they left off.
        counts: Row counts by outcome for the write that created this version.
        change_feed: The ID of the write that contains this version's effective changes, if any.
        bulk_load: Whether this version loaded rows without recording them in the change feed.
        last_identity: The high-water mark of the identity column, if any.
    """

    version: int
    schema: StructType
    spec: TableSpec
    layout: Layout
    partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    row_count: int = 0
    progress: Progress = field(default_factory=dict)
    counts: Mapping[str, int] = field(default_factory=dict)
    change_feed: str | None = None
    bulk_load: bool = False
    last_identity: int | None = None

    def __post_init__(self) -> None:
        if missing := [
            name for name in self.layout.columns if name not in self.schema.names
        ]:
            raise SpecError(
                f"the layout names the columns {missing}, which the table lacks"
            )

    def row_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data folders of ``partitions`` (default: all), relative to the table root."""
        return [
            f"data/{write_id}/rows/{PARTITION_COLUMN}={name}"
            for name, write_ids in self.partitions.items()
            if partitions is None or name in partitions
            for write_id in write_ids
        ]

    def change_folders(self) -> list[str]:
        """Return this version's change feed folder, if any, relative to the table root."""
        return [f"data/{self.change_feed}/changes"] if self.change_feed else []

    def next_version(
        self, counts: Mapping[str, int], progress: Progress | None
    ) -> Manifest:
        """Return the next manifest for a write with these ``counts``, without adding its files."""
        return replace(
            self,
            version=self.version + 1,
            row_count=self.row_count + counts.get(INSERT, 0) - counts.get(DELETE, 0),
            progress={**self.progress, **(progress or {})},
            counts=dict(counts),
            change_feed=None,
            bulk_load=False,
        )

    def with_spec(self, spec: TableSpec) -> Manifest:
        """Return a copy with a new spec, resetting ``last_identity`` if the identity changed."""
        last_identity = (
            self.last_identity if spec.identity == self.spec.identity else None
        )
        return replace(self, spec=spec, last_identity=last_identity)

    def with_files(
        self, write_id: str, written: Collection[str], replaced: Collection[str] = ()
    ) -> Manifest:
        """Return a copy that drops ``replaced`` partitions and adds a write to ``written`` ones."""
        retained = {
            name: write_ids
            for name, write_ids in self.partitions.items()
            if name not in replaced
        }
        updated = {name: [*retained.get(name, ()), write_id] for name in written}
        return replace(self, partitions=dict(sorted((retained | updated).items())))

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        serialized_fields = {
            "schema": self.schema.jsonValue(),
            "spec": self.spec.to_dict(),
            "layout": asdict(self.layout),
        }
        return json.dumps(vars(self) | serialized_fields, indent=1)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        """Deserialize a manifest from the output of ``to_json``."""
        values = json.loads(text)
        parsed_fields = {
            "schema": StructType.fromJson(values["schema"]),
            "spec": TableSpec.from_dict(values["spec"]),
            "layout": Layout(**values["layout"]),
        }
        return cls(**values | parsed_fields)


def check_partition_limit(partition_count: int, table_path: str) -> None:
    """Raise ``LimitError`` if ``partition_count`` exceeds the limit for a manifest."""
    if partition_count > MAX_PARTITIONS:
        raise LimitError(f"{table_path} would have over {MAX_PARTITIONS:,} partitions")


class ManifestLog:
    """The log of published manifests for the table at ``table_path``."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._table_path = table_path
        self._folder = Folder(spark, f"{table_path}/_versions")

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been published."""
        return self._folder.exists(f"{version:010d}/{_FILE_NAME}")

    def latest(self) -> int | None:
        """Return the latest version, using exponential search to avoid listing a long history."""
        low, high = -1, 0
        while self.has(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(mid) else (low, mid)
        return low if low >= 0 else None

    def read(self, version: int) -> Manifest:
        """Read the manifest of a published version."""
        return Manifest.from_json(
            self._folder.read_text(f"{version:010d}/{_FILE_NAME}")
        )

    def require_free(self, version: int) -> None:
        """Raise ``ConcurrentWriteError`` if another writer has published this version."""
        if self.has(version):
            raise self._conflict(version)

    def publish(self, manifest: Manifest) -> None:
        """Atomically publish a version, raising ``ConcurrentWriteError`` if it already exists."""
        check_partition_limit(len(manifest.partitions), self._table_path)
        with StagingFolder(
            self._folder.spark, self._folder.path
        ).discarded_on_error() as staging:
            staging.write_text(_FILE_NAME, manifest.to_json())
        if not staging.publish_as(f"{manifest.version:010d}"):
            raise self._conflict(manifest.version)

    def _conflict(self, version: int) -> ConcurrentWriteError:
        return ConcurrentWriteError(
            f"another writer made version {version} of {self._table_path}"
        )
