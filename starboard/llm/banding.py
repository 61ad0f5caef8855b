"""Find candidate buckets for MinHash LSH banding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.lookup import hot_key_condition


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Explode each ``node``'s ``buckets`` into ``band``, ``bucket`` and ``size`` rows, keeping only shared buckets.

    Supports up to 256 bands. Similar nodes collide in many bands, so buckets with identical members are deduplicated,
    keeping the earliest band. Hot buckets that are too large for one task are counted without shuffling their members.
    """
    passthrough_cols = [name for name in nodes.columns if name != "buckets"]
    # Store the band in the high bits so that the minimum bucket value belongs to the earliest band.
    entries = nodes.select(
        *passthrough_cols, F.posexplode("buckets").alias("band", "bucket")
    ).selectExpr(
        *passthrough_cols,
        "shiftleft(band - 128L, 56) | shiftrightunsigned(bucket, 8) AS bucket",
    )
    aggs = {"size": F.count("*"), "members": F.bit_xor(F.xxhash64("node"))}
    window_aggs = {
        name: agg.over(Window.partitionBy("bucket")) for name, agg in aggs.items()
    }
    if (is_hot := hot_key_condition(entries, ["bucket"])) is None:
        with_stats = entries.withColumns(window_aggs)
    else:
        hot_entries = entries.filter(is_hot)
        hot_stats = hot_entries.groupBy("bucket").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        non_hot_entries = entries.filter(~is_hot).withColumns(window_aggs)
        with_stats = non_hot_entries.unionByName(
            hot_entries.join(F.broadcast(hot_stats), "bucket")
        )
    return (
        with_stats.filter("size > 1")
        .groupBy(*passthrough_cols, "members", "size")
        .agg(F.min("bucket").alias("bucket"))
        .selectExpr(
            *passthrough_cols,
            "int(shiftright(bucket, 56) + 128) AS band",
            "bucket",
            "size",
        )
    )
