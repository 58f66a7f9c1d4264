"""Stored results that several jobs read, made once for each state of their source files."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from newslake.session import checkpoint_root, fresh_dir, hadoop_fs, path_exists


def _state(spark: SparkSession, path: str) -> str:
    """What tells one state of a file or folder from another, without listing its files here."""
    fs, jpath = hadoop_fs(spark, path)
    size = fs.getContentSummary(jpath)
    status = fs.getFileStatus(jpath)
    return f"{status.getPath()} {status.getModificationTime()} {size.getFileCount()} {size.getLength()}"


def published(spark: SparkSession, name: str, sources: list[str], build: Callable[[str], object]) -> str:
    """The folder that ``build(folder)`` filled from the files or folders ``sources``.

    It lies below the shared checkpoint folder and is made anew when a source changes. ``build`` writes to a new
    folder that only then gets its final name, so a job that is stopped leaves nothing half made, and of
    two jobs that build at once one result stays.
    """
    key = hashlib.md5("\n".join(_state(spark, s) for s in sources).encode(), usedforsecurity=False).hexdigest()
    target = f"{checkpoint_root(spark)}/published/{name}-{key}"
    if not path_exists(spark, target):
        made = fresh_dir(spark, name)
        build(made)
        fs, jtarget = hadoop_fs(spark, target)
        fs.mkdirs(jtarget.getParent())
        if path_exists(spark, target) or not fs.rename(hadoop_fs(spark, made)[1], jtarget):
            return made
    return target


def source(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
