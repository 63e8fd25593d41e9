"""Tables that are replaced as a whole: versioned folders behind one committed pointer.

A table's folder holds one folder per version and, in ``_current``, numbered
files that each name a version; the highest number counts.  A replacement
writes its version in full and then adds the next file.  So there is a table at
every moment, a crash at any step leaves the old one, and frames that were read
earlier stay readable.  Old versions stay until the folder's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(conf)


def new_version(path: str) -> str:
    """A folder for the next version of the table at ``path``."""
    return f"{path.rstrip('/')}/_versions/{uuid.uuid4().hex}"


def _pointers(spark: SparkSession, path: str) -> list[str]:
    folder, files = _files(spark, f"{path.rstrip('/')}/_current")
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def commit(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` (any text) what readers of ``path`` find from now on."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    written, files = _files(spark, f"{path.rstrip('/')}/_commits/{uuid.uuid4().hex}")
    out = files.create(written, False)
    out.write(bytearray(version.encode()))
    out.close()
    number = max([int(name) for name in _pointers(spark, path) if name.isdigit()], default=0) + 1
    target, _ = _files(spark, f"{path.rstrip('/')}/_current/{number:012d}")
    files.mkdirs(target.getParent())
    # This rename fails if another writer took the number, so no commit is lost unseen.
    rule = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(written), files.makeQualified(target), rule)


def committed(spark: SparkSession, path: str) -> str | None:
    """What was committed last for ``path``, if anything was."""
    numbers = [name for name in _pointers(spark, path) if name.isdigit()]
    if not numbers:
        return None
    return spark.read.text(f"{path.rstrip('/')}/_current/{numbers[-1]}", wholetext=True).first()[0]


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version of the table at ``path`` and commit it; returns the version's folder."""
    version = new_version(path)
    write(version)
    commit(spark, path, version)
    return version


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` as it is now; None before its first version."""
    version = committed(spark, path)
    return None if version is None else spark.read.parquet(version)
