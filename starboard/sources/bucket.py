"""Bucket layout for landing, processed and rejected files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.sources.files import write_files
from starboard.storage import scratch
from starboard.storage.paths import StorePath

LANDING = "landing"
HISTORY = "processed"
REJECTED = "rejected"


@dataclass(frozen=True)
class Bucket:
    """A storage location where files arrive in ``landing/`` and move to ``processed/`` once loaded."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/{LANDING}"

    @property
    def history(self) -> str:
        return f"{self.root}/{HISTORY}"

    @property
    def rejected(self) -> str:
        return f"{self.root}/{REJECTED}"

    @classmethod
    def restore(cls, files_df: DataFrame) -> Bucket:
        """Create a bucket in scratch storage, writing each row's ``body`` to its ``file_path``."""
        spark = files_df.sparkSession
        bucket = cls(scratch.new_scratch_path(spark, "bucket"))
        StorePath(spark, bucket.landing).make_folder()
        write_files(files_df, bucket.root)
        return bucket


def is_directly_inside(folder: str) -> Column:
    """Check whether ``file_path`` is a file in a top-level folder, excluding the folder marker and subfolders."""
    relative_path = F.substr(F.col("file_path"), F.lit(len(folder) + 2))
    return (
        F.col("file_path").startswith(f"{folder}/")
        & (relative_path != "")
        & ~relative_path.contains("/")
    )
