"""Restore archived deliveries to a folder so that file-based jobs can reprocess them.

Files are written by the executors. Each is stored under a hash of its name, which is valid on any file system and
never treated as hidden. A mapping table in the same folder holds the names, and ``original_names`` joins them back.
"""

import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    repeat,
    sha2,
    sort_array,
    struct,
    zip_with,
)

from caseloom.functions.text import base_name
from caseloom.sources.decoding import decode_rows
from caseloom.sources.folders import make_folder, qualify_path, get_arrow_fs_and_path

LINES_PER_CHUNK = 50_000
_NAMES_PATH = "_archive/names"


def _write_file(stored_name: str, content: bytes, root: str) -> Iterator[tuple]:
    """Write to a hidden temporary file and rename it, so that a retried task never leaves a partial file."""
    file_system, folder = get_arrow_fs_and_path(root)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{folder}/{stored_name}")
    yield (stored_name,)


def _write_files(chunks: DataFrame, folder: str) -> None:
    make_folder(chunks.sparkSession, folder)
    write_file = partial(_write_file, root=qualify_path(chunks.sparkSession, folder))
    digest = sha2(concat_ws(":", "first_line", "file_path"), 256)
    hashed_chunks = chunks.toDF("file_path", "first_line", "content").withColumn(
        "digest", digest
    )
    decode_rows(
        hashed_chunks, ["digest", "content"], write_file, "stored_name STRING"
    ).write.parquet(f"{folder}/{_NAMES_PATH}", "append")


def restore_files(files: DataFrame, folder: str) -> None:
    """Write each ``(file_name, file_bytes)`` row as a file in ``folder``."""
    _write_files(files.select("file_name", lit(1).cast("long"), "file_bytes"), folder)


def restore_text_files(
    lines: DataFrame, folder: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Write ``(file_path, line_no, line_text)`` rows as text files in ``folder``. Missing lines are left blank.

    Files are stored in chunks so that no task has to hold a large file in memory.
    """
    chunk_id = floor((col("line_no") - 1) / lines_per_chunk)
    chunks = (
        lines.filter(col("line_no") >= 1)
        .groupBy("file_path", chunk_id)
        .agg(sort_array(collect_list(struct("line_no", "line_text"))).alias("lines"))
    )
    terminated_lines = zip_with(
        "lines",
        F.slice("lines.line_no", 2, lines_per_chunk),
        lambda line, next_line_no: concat(
            line["line_text"],
            repeat(
                lit("\n"), coalesce(next_line_no - line["line_no"], lit(1)).cast("int")
            ),
        ),
    )
    _write_files(
        chunks.select(
            "file_path",
            get("lines.line_no", 0),
            array_join(terminated_lines, "").cast("binary"),
        ),
        folder,
    )


def original_names(listing: DataFrame, folder: str) -> DataFrame:
    """Restore the original ``file_path`` in a listing of ``folder`` and add each file's ``first_line`` number."""
    schema = "stored_name STRING, file_path STRING, first_line BIGINT"
    name_mapping = listing.sparkSession.read.schema(schema).parquet(
        f"{folder}/{_NAMES_PATH}"
    )
    stored_files = listing.withColumn("stored_name", base_name("file_path")).drop(
        "file_path"
    )
    return stored_files.join(name_mapping, "stored_name").select(
        *listing.columns, "first_line"
    )
