"""List, write and move files on the executors using DataFrames.

A *listing* has ``file_name`` (relative to the folder), ``size_bytes`` and ``modified_second``. Spark's built-in file
source silently skips empty files and files with names that Hadoop treats as hidden or cannot address. Delivered
files must never be dropped, so tasks access them through Arrow, using the session's configuration.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from functools import partial
from itertools import islice
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starboard.session import with_default_conf
from starboard.sources import file_tasks
from starboard.sources.file_tasks import Folder, Record
from starboard.storage.paths import StorePath, escape_globs, get_hadoop_conf
from starboard.storage.scratch import materialize, new_scratch_path

LISTING_COLUMNS = tuple(file_tasks.LISTING.names)
LISTING_SCHEMA = "file_name string, size_bytes bigint, modified_second bigint"
MAX_LISTING_TASKS = 64
NAMES_PER_PAGE = 10_000

_UNSUPPORTED_NAME_PATTERN = r"^[_.]|[/:]|\._COPYING_\z"
# By default Spark sends each Python worker up to 10,000 rows per batch, and here each row holds an entire file.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# Maps Hadoop S3 config keys (without the ``fs.s3a.`` or ``fs.s3a.bucket.NAME.`` prefix) to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve a path to a ``Folder`` for tasks, using the same credentials, endpoint and mount table as Spark."""
    scheme, _, location = path.partition("://")
    if scheme not in ("s3", "s3a", "s3n"):
        return Folder(StorePath(spark, path).physical_uri)
    hadoop_conf = get_hadoop_conf(spark)
    bucket = location.partition("/")[0]

    def get_s3_conf(key: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{key}") or hadoop_conf.get(
            f"fs.s3a.{key}"
        )

    options = {
        option: value
        for key, option in _S3_OPTIONS.items()
        if (value := get_s3_conf(key))
    }
    return Folder(
        location,
        options
        | {
            "scheme": (
                "http" if get_s3_conf("connection.ssl.enabled") == "false" else "https"
            )
        },
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List the files in a folder, optionally recursively. A missing folder produces an empty listing.

    Mounted folders are hash-partitioned across tasks by file name. Other filesystems return paginated names to a
    single caller, so the names are staged in scratch space and their metadata is fetched in parallel.
    """
    resolved_folder = resolve_folder(spark, folder)
    if resolved_folder.is_mounted:
        num_partitions = min(spark.sparkContext.defaultParallelism, MAX_LISTING_TASKS)
        partitions_df = spark.range(num_partitions, numPartitions=num_partitions)
        return map_records(
            partitions_df,
            partial(file_tasks.list_share, resolved_folder, recursive, num_partitions),
            LISTING_SCHEMA,
        )

    staging_dir = new_scratch_path(spark, "listing")
    file_names = StorePath(spark, folder).file_names(recursive)
    StorePath(spark, staging_dir).make_folder()
    while page := [
        json.dumps({"file_name": name}) for name in islice(file_names, NAMES_PER_PAGE)
    ]:
        StorePath(spark, f"{staging_dir}/{uuid4().hex}.json").write_text(
            "\n".join(page)
        )
    file_names_df = spark.read.schema("file_name string").json(
        escape_globs(staging_dir)
    )
    return map_files(
        file_names_df, partial(file_tasks.look_up, resolved_folder), LISTING_SCHEMA
    )


def file_stream_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps file stream listing parallelism, avoiding one Spark task per file."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return with_default_conf(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def stream_listing(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream a listing of a folder's new top-level files that Spark's file source detects, without opening them."""
    root = str(StorePath(spark, folder))
    # Recursive lookup prevents Spark from inferring a partition from a subfolder named like "a=b".
    stream_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .load(escape_globs(root))
    )
    # Escape plus signs: they are literal in paths, but url_decode would convert them to spaces.
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    file_name = F.substr(file_path, F.lit(len(root.rstrip("/")) + 2))
    listing_df = stream_df.filter(~file_name.rlike(_UNSUPPORTED_NAME_PATTERN)).select(
        file_name.alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.unix_seconds("modificationTime").alias("modified_second"),
    )
    # Coalesce because Spark plans a task for every few files, even though their content is not read.
    return listing_df.coalesce(spark.sparkContext.defaultParallelism)


def checksum_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Return the listing with a ``sha256`` checksum of each file's content."""
    task = partial(file_tasks.checksum, resolve_folder(listing_df.sparkSession, folder))
    return map_files(listing_df, task, f"{LISTING_SCHEMA}, sha256 string")


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each ``body`` to ``<root>/<file_path>``. A path with a trailing slash only creates the folder."""
    contents_df = files_df.select(
        "file_path", F.col("body").cast("binary").alias("content")
    )
    task = partial(file_tasks.write, resolve_folder(files_df.sparkSession, root))
    with with_default_conf(files_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        write_noop(map_records(contents_df, task, "file_path string"))


def move_files(listing_df: DataFrame, source: str, target: str) -> DataFrame:
    """Move the listed files to another folder on the same filesystem, overwriting any with the same name.

    Uses the filesystem's native rename, so a file is removed from ``source`` only once it exists in ``target``. Files
    modified since they were listed count as new deliveries and are skipped. Returns ``file_name`` and ``moved``.
    """
    return materialize(
        with_move_status(listing_df, source, target, F.lit(True)).select(
            "file_name", "moved"
        )
    )


def with_move_status(
    listing_df: DataFrame, source: str, target: str, should_move: Column
) -> DataFrame:
    """Add a ``moved`` column. Files matching ``should_move`` are moved as in ``move_files``, but only on evaluation."""
    task = partial(
        file_tasks.move, *prepare_move_folders(listing_df.sparkSession, source, target)
    )
    schema_ddl = f"{listing_df.schema.toNullable().toDDL()}, moved boolean"
    return map_files(listing_df.withColumn("is_wanted", should_move), task, schema_ddl)


def prepare_move_folders(
    spark: SparkSession, source: str, target: str
) -> tuple[Folder, Folder]:
    """Resolve both folders, checking that they are distinct and on the same filesystem. Create the target if needed."""
    paths = StorePath(spark, source), StorePath(spark, target)
    if (
        urlsplit(paths[0].uri)[:2] != urlsplit(paths[1].uri)[:2]
        or paths[0].uri == paths[1].uri
    ):
        raise ValueError(
            f"{source} and {target} must be different folders of one store"
        )
    paths[1].make_folder()
    return resolve_folder(spark, source), resolve_folder(spark, target)


def map_files(
    listing_df: DataFrame, action: Callable[[Record], Iterable[Record]], schema_ddl: str
) -> DataFrame:
    """Run ``map_records`` on a listing repartitioned across all cores. It is small, but every row requires I/O."""
    num_partitions = listing_df.sparkSession.sparkContext.defaultParallelism
    return map_records(
        listing_df.repartition(num_partitions, "file_name"), action, schema_ddl
    )


def map_records(
    df: DataFrame, action: Callable[[Record], Iterable[Record]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``action`` over the rows. ``schema_ddl`` columns missing from a result are copied from its input row."""
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(
        partial(file_tasks.for_each_record, action, to_arrow_schema(schema)), schema
    )


def write_noop(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
