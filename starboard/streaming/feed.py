"""Replay a table as a stream to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.storage import scratch
from starboard.storage.paths import StorePath

NUM_DELIVERIES = 3


def simulate_deliveries(
    df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Publish ``df`` to a watched folder in ``num_deliveries`` deliveries, yielding the stream after each.

    Rows are hash-partitioned by ``load_id``, regardless of time, and each delivery folder is published atomically.
    A job run to completion after each delivery therefore receives complete loads out of order and restarts in between.
    """
    spark = df.sparkSession
    feed_dir = scratch.new_scratch_path(spark, "feed")
    staging_dir = f"{feed_dir}/pending"
    watched_dir = f"{feed_dir}/arrived"
    df.withColumn(
        "delivery", F.pmod(F.xxhash64("load_id"), num_deliveries)
    ).write.partitionBy("delivery").parquet(staging_dir)
    StorePath(spark, watched_dir).make_folder()
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(watched_dir)
    )
    for delivery_id in range(num_deliveries):
        delivery_path = StorePath(spark, f"{staging_dir}/delivery={delivery_id}")
        if delivery_path.exists():
            delivery_path.publish_as(
                StorePath(spark, f"{watched_dir}/delivery-{delivery_id}")
            )
        yield stream_df
