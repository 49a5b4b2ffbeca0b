"""Path, staged write and partition naming utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    url_decode,
    when,
)
from pyspark.sql.types import StringType

# Sibling directory for backups of replaced output. Readers skip names with a leading underscore.
BACKUP_FOLDER = "_replaced"

# Matches what a completed or aborted write leaves behind: part files, markers, checksums, and
# staging and partition directories.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*,*=*}"


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme or host."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` when the block exits successfully.

    Until then, readers see the existing output, and a failed write leaves it unchanged. The old
    output is moved to a backup directory, never deleted; see ``list_backups``. The swap is not
    atomic: ``path`` is briefly missing between the two renames. Concurrent writers are unsupported.

    Raises ``FileExistsError`` if ``path`` is a file, or a directory that contains anything other
    than Spark output, so that a wrong path cannot displace unrelated files.
    """
    fs, hadoop_path = get_filesystem_and_path(spark, path)

    def count_matches(pattern: str) -> int:
        return len(
            fs.globStatus(
                get_filesystem_and_path(spark, f"{glob_escape(path)}/{pattern}")[1]
            )
            or ()
        )

    def move(source: JavaObject, target: JavaObject) -> None:
        if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
            raise OSError(f"could not move {source} to {target}")

    if fs.isFile(hadoop_path) or count_matches("*") > count_matches(_SPARK_OUTPUT_GLOB):
        raise FileExistsError(
            f"{path} holds more than earlier output, and is not replaced"
        )
    parent, name = _split_path(spark, path)
    _, staging_path = get_filesystem_and_path(
        spark, f"{parent}/_draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path.toString()
    except BaseException:
        fs.delete(staging_path, True)
        raise
    if fs.exists(hadoop_path):
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        move(
            hadoop_path,
            get_filesystem_and_path(
                spark, f"{parent}/{BACKUP_FOLDER}/{name}/{timestamp}"
            )[1],
        )
    move(staging_path, fs.makeQualified(hadoop_path))
    spark.catalog.refreshByPath(path)


def list_backups(spark: SparkSession, path: str) -> list[str]:
    """List the backups of ``path``, oldest first. Restoring or deleting them is up to the caller."""
    parent, name = _split_path(spark, path)
    return sorted(
        glob_paths(spark, glob_escape(f"{parent}/{BACKUP_FOLDER}/{name}") + "/*")
    )


def replace_table(rows: DataFrame, path: str) -> None:
    """Overwrite a Parquet table. Safe even if ``rows`` is derived from that table."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write each DataFrame to ``folder/<name>`` as Parquet, publishing after all writes succeed."""
    with ExitStack() as stack:
        for name, df in tables.items():
            staging_path = stack.enter_context(
                replacing(df.sparkSession, f"{folder}/{name}")
            )
            df.write.parquet(staging_path)


def partition_label(rows: DataFrame, name: str) -> Column:
    """Return a short, filesystem-safe partition directory label for the values of column ``name``.

    Non-string values and simple lowercase names are used as is. Any other string becomes a readable
    slug plus a hash. This is not reversible, so the original value must be stored separately.
    """
    value = col(name)
    if not isinstance(rows.schema[name].dataType, StringType):
        return value
    slug = left(regexp_replace(lower(value), "[^a-z0-9]+", "-"), lit(24))
    hashed_label = concat_ws(".", slug, left(sha2(value, 256), lit(32)))
    return when(value.rlike(r"\A[a-z0-9_-]{1,48}\z"), value).otherwise(hashed_label)


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    return parent, name
