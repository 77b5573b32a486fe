"""File and folder utilities for any file system accessible to the cluster."""

import re
import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr

from caseloom.session import bulk_listing, materialize
from caseloom.sources.decoding import decode_rows
from caseloom.sources.tables import create_local_df

_BYTES_PER_TASK = 64 * 2**20
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_ENTRY_SCHEMA = "path STRING, length BIGINT, content BINARY"
# Matches the names that Spark's file listing skips.
_HIDDEN_FILE_PATTERN = r"\A[._]|\._COPYING_\Z"


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as it appears in Spark's file listings."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or folder within the same file system."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not file_system.rename(
        hadoop_path, _get_hadoop_fs_and_path(spark, destination)[1]
    ):
        raise OSError(f"{path} could not be moved to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def get_arrow_fs_and_path(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified location. For use on executors."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", location
    ).groups()
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(path)}")


def read_bytes(location: str) -> bytes:
    """Read the contents of a file. For use on executors."""
    file_system, path = get_arrow_fs_and_path(location)
    with file_system.open_input_file(path) as stream:
        return stream.read()


def _select_file_columns(listing: DataFrame, root: str) -> DataFrame:
    return listing.select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        col("path").alias("location"),
        col("length").alias("size_bytes"),
        col("content").alias("file_bytes"),
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively scan ``folder`` for non-empty files.

    Returns ``file_path`` (relative to ``folder``), ``location``, ``size_bytes`` and ``file_bytes``. Files are opened
    only if ``file_bytes`` is used.
    """
    root = qualify_path(spark, folder)
    return _select_file_columns(
        spark.read.load(
            root, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        ),
        root,
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same columns as ``scan_folder``, emitting each file once regardless of its modification time."""
    root = qualify_path(spark, folder)
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return _select_file_columns(
        spark.readStream.load(root, "binaryFile", _BINARY_FILE_SCHEMA, **options), root
    )


def read_lines(listing: DataFrame) -> DataFrame:
    """Read the listed files with Spark's text source, splitting on line feeds.

    The locations are collected to the driver because the text source requires a list of paths.
    """
    paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)
        for (location,) in listing.select("location").collect()
    ]
    with bulk_listing(listing.sparkSession):
        return listing.sparkSession.read.text(paths, lineSep="\n")


def _list_entries(directory: str) -> Iterator[tuple]:
    file_system, path = get_arrow_fs_and_path(directory)
    for entry in file_system.get_file_info(arrow_fs.FileSelector(path)):
        if not re.search(_HIDDEN_FILE_PATTERN, entry.base_name):
            yield f"{directory}/{entry.base_name}", (
                entry.size if entry.is_file else None
            ), None


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under ``folder`` without their contents, including the empty files that Spark's listing omits.

    Directories are traversed breadth-first on the executors.
    """
    root, levels = qualify_path(spark, folder), []
    directories = create_local_df(spark, [(root,)], "directory STRING")
    while not levels or not directories.isEmpty():
        partitioned_dirs = (
            directories.repartition(spark.sparkContext.defaultParallelism)
            if levels
            else directories
        )
        levels.append(
            materialize(
                decode_rows(
                    partitioned_dirs, ["directory"], _list_entries, _ENTRY_SCHEMA
                )
            )
        )
        directories = (
            levels[-1].filter("length IS NULL").select(col("path").alias("directory"))
        )
    return _select_file_columns(
        reduce(DataFrame.union, levels).filter("length IS NOT NULL"), root
    ).drop("file_bytes")


def estimate_read_tasks(listing: DataFrame) -> int:
    """Estimate the number of tasks needed to read the listed files, or return 0 if there are none.

    Spark would otherwise size partitions by the listing, which is tiny, rather than by the files.
    """
    num_files, total_bytes = listing.agg(count("*"), F.sum("size_bytes")).first()
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    return min(num_files, max(num_cores, (total_bytes or 0) // _BYTES_PER_TASK))


def read_file_contents(listing: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``file_bytes`` of each listed file."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            yield pa.record_batch(
                {
                    "file_path": [file["file_path"]],
                    "file_bytes": [read_bytes(file["location"])],
                }
            )

    repartitioned = listing.select("file_path", "location").repartition(
        max(estimate_read_tasks(listing), 1)
    )
    return repartitioned.mapInArrow(read_batches, "file_path STRING, file_bytes BINARY")
