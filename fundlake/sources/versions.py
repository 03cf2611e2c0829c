"""Which folder holds each category of a stored table.

A table's rows lie in its own folder until categories are replaced.  Their new
rows are then written whole to a folder of their own inside it, and a numbered
list of the replaced categories is published by one rename.  Readers follow the
latest list, so they see all old rows or all new ones, and a writer stopped
before the rename has changed nothing.  A category replaced by no rows is empty.

Spark skips names that begin with an underscore when it lists a table, so lists
and replacements stay out of plain reads and go when the table is overwritten.
One writer may replace categories of a table at a time; of two, one fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

LISTS = "_versions"


def _file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and a function that makes its path objects."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def exists(spark: SparkSession, path: str) -> bool:
    files, to_path = _file_system(spark, path)
    return files.exists(to_path(path))


def _latest(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    files, to_path = _file_system(spark, path)
    folder = to_path(f"{path}/{LISTS}")
    if not files.exists(folder):
        return 0, {}
    numbers = [int(name) for name in (status.getPath().getName() for status in files.listStatus(folder)) if name.isdigit()]
    if not numbers:
        return 0, {}
    stream = files.open(to_path(f"{path}/{LISTS}/{max(numbers):010d}"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), json.loads(text)


def replaced(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Folders of replaced categories, with the categories that each holds."""
    folders: dict[str, list[str]] = {}
    for category, name in _latest(spark, path)[1].items():
        folders.setdefault(f"{path}/{name}", []).append(category)
    return folders


def new_folder(path: str) -> str:
    return f"{path}/_rows-{uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str, folder: str, categories: Iterable[str]) -> None:
    """From now on read ``categories`` from ``folder``, which :func:`new_folder` named."""
    number, current = _latest(spark, path)
    files, to_path = _file_system(spark, path)
    name = folder.rsplit("/", 1)[1]
    draft = to_path(f"{path}/{LISTS}/draft{name}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(current | dict.fromkeys(categories, name)), "utf-8"))
    finally:
        stream.close()
    final = to_path(f"{path}/{LISTS}/{number + 1:010d}")
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another writer has replaced categories of {path}; read the table again and retry")
