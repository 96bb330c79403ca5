"""Read, list and write the files in a directory tree as DataFrames with root-relative paths."""

import re
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.schemas import BINARY, LONG, STRING, TIMESTAMP, schema
from rankcast.session import clone_session, temporary_settings
from rankcast.sources import file_tasks
from rankcast.sources.filesystem import Location
from rankcast.sources.tables import create_local_df

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)

_BINARY_FILE_SCHEMA = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)

_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.psv",
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
    # Hadoop's checksummed local file system can't open file names that contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Each task writes one file at a time, so there is no benefit to large Arrow batches.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * 2**20}

# By default, the file stream source ignores files over a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

END_OF_FILE = 2**62


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``path``, ``modified_at``, ``size`` and ``content`` for each non-empty ``.psv`` file.

    The directory tree is read recursively. Unreadable files are skipped.
    """
    return _normalize_file_columns(
        spark.read.format("binaryFile").options(**_READ_OPTIONS).load(root), root
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``path``, ``modified_at`` and ``size`` for each non-empty file in the year directories.

    The year directories are listed in parallel on the executors, without opening any files.
    """
    root_location = Location(spark, root)
    if not root_location.exists():
        raise ValueError(f"Path does not exist: {root}")
    year_dirs = [
        (name,)
        for name in root_location.child_names()
        if re.fullmatch("[0-9]{4}", name)
    ]
    dirs_df = create_local_df(spark, year_dirs, schema(folder=STRING)).repartition(
        max(1, len(year_dirs))
    )
    list_fn = partial(file_tasks.list_folders, _resolve_storage_root(spark, root))
    files_df = dirs_df.mapInArrow(list_fn, schema(path=STRING, micros=LONG, size=LONG))
    modified_at = F.timestamp_micros("micros").alias("modified_at")
    return files_df.filter(F.col("size") > 0).select("path", modified_at, "size")


def watch_files(spark: SparkSession, root: str, max_batch_bytes: int) -> DataFrame:
    """Streaming version of ``list_files`` that emits each file once, including late arrivals."""
    # By default, Spark would launch one listing task per file in each micro-batch.
    parallelism = spark.sparkContext.defaultParallelism
    conf = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    reader = (
        clone_session(spark, conf)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    reader.options(
        **_READ_OPTIONS,
        maxFileAge=UNLIMITED_FILE_AGE,
        maxBytesPerTrigger=max_batch_bytes,
    )
    return _normalize_file_columns(reader.load(root), root).drop("content")


def read_ranges(ranges_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the lines of ``path`` that start in byte range ``[start, end)``.

    Only the listed files are opened. ``content`` is null for ranges that can't be read.
    """
    read_fn = partial(
        file_tasks.read_ranges, _resolve_storage_root(ranges_df.sparkSession, root)
    )
    return ranges_df.mapInArrow(read_fn, schema(ranges_df.schema, content=BINARY))


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path`` directly from the executors.

    Spark's built-in writers don't support custom file names. Each file's modification time is
    set to ``modified_at`` if the file system supports it.
    """
    Location(files_df.sparkSession, root).make_folder()
    write_fn = partial(
        file_tasks.save_files, _resolve_storage_root(files_df.sparkSession, root)
    )
    output_df = files_df.select(
        "path", F.unix_micros("modified_at").alias("micros"), "content"
    )
    with temporary_settings(files_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        output_df.mapInArrow(write_fn, "path string").count()


def _resolve_storage_root(spark: SparkSession, root: str) -> file_tasks.StorageRoot:
    uri = Location(spark, root).resolved()
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    option_names = file_tasks.S3_SETTINGS if uri.startswith("s3a:") else {}
    fs_options = {
        name: hadoop_conf.get(key)
        for key, name in option_names.items()
        if hadoop_conf.get(key)
    }
    return file_tasks.StorageRoot(uri, fs_options)


def _normalize_file_columns(binary_files_df: DataFrame, root: str) -> DataFrame:
    prefix = Location(binary_files_df.sparkSession, root).qualified().rstrip("/") + "/"
    return binary_files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size"),
        "content",
    )
