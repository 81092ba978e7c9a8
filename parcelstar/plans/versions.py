"""Sets of tables that are replaced as a whole.

A job writes every table of a set into a new version folder and then marks
it complete.  The mark is never changed, so readers see the version before
until the new one is whole, also when the job stops half way.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def new_version_dir(dest: str) -> str:
    """A folder that no earlier version has, named later than all of them."""
    return f"{dest.rstrip('/')}/versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_version(spark: SparkSession, version_dir: str) -> None:
    """Mark a version as whole."""
    name = version_dir.rsplit("/", 1)[1]
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.text(f"{version_dir}/_complete")


def current_version_dir(spark: SparkSession, dest: str) -> str:
    """Folder of the latest complete version under ``dest``."""
    dest = dest.rstrip("/")
    marks = spark.read.text(f"{dest}/versions/*/_complete")
    return f"{dest}/versions/{marks.agg(F.max('value')).first()[0]}"
