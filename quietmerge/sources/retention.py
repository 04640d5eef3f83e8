"""Identify a stored table's expired files for cleanup by a retention tool.

The library never deletes published files itself, since it cannot tell whether they are still in use.
"""

from __future__ import annotations

from quietmerge.sources.files import Folder
from quietmerge.sources.manifest import Manifest
from quietmerge.sources.table import StoredTable


def find_expired_folders(table: StoredTable, keep_from: int) -> list[str]:
    """Return the existing folders referenced only by versions before ``keep_from``.

    Deleting them makes time travel and the change feed unavailable for those versions. The latest
    version is always retained, and folders of in-progress writes are never returned.
    """
    manifests = table.history()
    keep_from = max(0, min(keep_from, table.version))
    expired = _get_referenced_folders(manifests[:keep_from])
    retained = _get_referenced_folders(manifests[keep_from:])
    root = Folder(table.spark, table.path)
    return [
        f"{table.path}/{folder}"
        for folder in sorted(expired - retained)
        if root.exists(folder)
    ]


def _get_referenced_folders(manifests: list[Manifest]) -> set[str]:
    return set().union(
        *(manifest.row_folders() + manifest.change_folders() for manifest in manifests)
    )
