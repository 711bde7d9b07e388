"""Commit markers: small files that make a finished piece of work visible, once.

A marker is a folder that holds one JSON file.  It is filled under a temporary
name and then renamed, so no reader ever sees part of it and a writer stopped at
any point leaves either nothing or a whole marker.  Of several writers of one
marker the first wins: renaming a folder to one that exists never replaces it.
This needs a file system that renames folders in one step, such as HDFS or a
local or network disk; plain object stores copy instead and allow one writer only.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

_FILE = "state.json"


def publish(spark: SparkSession, folder: str, name: str, state: dict) -> bool:
    """Create the marker ``name`` with ``state`` unless it exists; tells whether it now holds this state."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    filled = path(os.path.join(folder, f".{name}-{uuid.uuid4().hex}"))
    files = filled.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(path(filled, _FILE), False)
    out.write(json.dumps(state).encode())
    out.close()
    target = path(os.path.join(folder, name))
    if not files.exists(target):
        files.rename(filled, target)
    # Another writer may have come first; then the rename has put this folder beside its file.
    found = spark.read.text(os.path.join(folder, name, _FILE), wholetext=True).first()
    return json.loads(found.value) == state


def published(spark: SparkSession, folder: str, prefix: str, schema: str) -> list[Row]:
    """States of all markers whose names start with ``prefix``."""
    try:
        return spark.read.schema(schema).json(os.path.join(folder, f"{prefix}*", _FILE)).collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
