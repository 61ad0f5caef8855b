"""Read text files in splits, with line numbers. Spark's text source skips hidden files and cannot number lines."""

from __future__ import annotations

import fnmatch
import io
import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.sources.file_tasks import Folder, Record
from starboard.sources.files import list_files, resolve_folder, map_records
from starboard.storage.paths import StorePath

SPLIT_BYTES = 2**27

_SPLIT_SCHEMA = "file_name string, start bigint, stop bigint"
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst|lz4)\z"


def read_lines(
    spark: SparkSession, path: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a file, folder or glob into rows of ``load_id`` (the full file path), ``line_no`` and ``line_text``.

    Compressed files are not split. For other files, every split but the last is read twice to compute line numbers.
    """
    root, files_df = _list_matching_files(spark, path)
    folder = resolve_folder(spark, root)
    num_partitions = spark.sparkContext.defaultParallelism
    max_start = F.when(F.col("file_name").rlike(_COMPRESSED_FILE_PATTERN), 0).otherwise(
        F.col("size_bytes") - 1
    )
    split_end = F.col("start") + piece_bytes
    splits_df = (
        files_df.filter("size_bytes > 0")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), max_start, F.lit(piece_bytes)))
        )
        .select(
            "file_name",
            "start",
            F.when(split_end <= max_start, split_end).alias("stop"),
        )
    )
    counts_df = map_records(
        splits_df.repartition(num_partitions, "file_name", "start"),
        partial(_count_split_lines, folder),
        f"{_SPLIT_SCHEMA}, n long",
    )
    line_offset = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("start")
    ) - F.col("n")
    offsets_df = counts_df.withColumn("n_earlier", line_offset).repartition(
        num_partitions, "file_name", "start"
    )
    return map_records(
        offsets_df,
        partial(_read_split, folder),
        "file_name string, line_no long, line binary",
    ).select(
        F.concat(F.lit(f"{StorePath(spark, root)}/"), "file_name").alias("load_id"),
        "line_no",
        F.col("line").cast("string").alias("line_text"),
    )


def _list_matching_files(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the base folder (before any wildcard) and a listing of the matching files under it."""
    input_path = StorePath(spark, path)
    if input_path.is_folder():
        return path, list_files(spark, path)
    *parent_parts, name = parts = str(input_path).split("/")
    if input_path.exists():
        return "/".join(parent_parts), list_files(spark, "/".join(parent_parts)).filter(
            F.col("file_name") == name
        )
    first_glob_index = next(
        (index for index, part in enumerate(parts) if re.search(r"[*?\[]", part)), None
    )
    if first_glob_index is None:
        raise FileNotFoundError(path)
    root = "/".join(parts[:first_glob_index])
    patterns = parts[first_glob_index:]
    name_parts = F.split("file_name", "/")
    files_df = list_files(spark, root, recursive=len(patterns) > 1).filter(
        F.size(name_parts) == len(patterns)
    )
    for index, pattern in enumerate(patterns):
        files_df = files_df.filter(
            F.get(name_parts, index).rlike(f"^{fnmatch.translate(pattern)}")
        )
    return root, files_df


def _count_split_lines(folder: Folder, piece: Record) -> Iterator[Record]:
    yield {
        "n": (
            0
            if piece["stop"] is None
            else sum(1 for _ in _iter_split_lines(folder, piece))
        )
    }


def _read_split(folder: Folder, piece: Record) -> Iterator[Record]:
    for line_no, line in enumerate(
        _iter_split_lines(folder, piece), piece["n_earlier"] + 1
    ):
        yield {"line_no": line_no, "line": line.removesuffix(b"\n").removesuffix(b"\r")}


def _iter_split_lines(folder: Folder, piece: Record) -> Iterator[bytes]:
    """Yield the lines that start within the split's byte range."""
    file_name = piece["file_name"]
    offset = piece["start"]
    stop = piece["stop"]
    if offset:
        stream = io.BufferedReader(
            folder.store.open_input_file(folder.path(file_name)), 2**22
        )
        offset = stream.seek(offset - 1) + len(stream.readline())
    else:
        stream = folder.read(file_name, compression="detect")
    with stream:
        while (stop is None or offset < stop) and (line := stream.readline()):
            yield line if offset else line.removeprefix("\N{BYTE ORDER MARK}".encode())
            offset += len(line)
