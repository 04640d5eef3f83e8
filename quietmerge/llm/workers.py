"""Worker setup for operators that run Python code on executors."""

from __future__ import annotations

import io
import os
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from quietmerge.sources.files import Folder
from quietmerge.sources.scratch import create_scratch_folder

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# A worker allocates several arrays that scale with a batch's text, outside Spark's managed memory.
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_PACKAGE_NAME = __name__.partition(".")[0]
_ARCHIVE_NAME = f"{_PACKAGE_NAME}-workers.zip"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size.

    The operators are lazy, so the batch size is set session-wide, unless it is already configured.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, files(_PACKAGE_NAME), _PACKAGE_NAME)
    folder = Folder(spark, create_scratch_folder(spark, "code", lasting=True))
    folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
    _prepared_contexts.add(spark.sparkContext)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def _add_sources(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
