"""Bin-pack tokenized documents into training sequences, splitting only documents that exceed the capacity.

A sequence holds at most two pieces longer than a third of the capacity, so placing them is a matching problem, solved
optimally by pairing each with the largest piece that still fits. Smaller pieces are then placed with best-fit
decreasing.

Pieces are sorted by length and distributed round-robin into buckets of bounded size (lanes), so every lane has the
same length distribution as the corpus. Lanes are packed independently, wasting about half a sequence per lane.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.arrays import Batches, sizes_to_offsets, iter_text_slices
from starboard.llm.documents import unwrap_rows
from starboard.llm.tokens import ENCODE_BATCH_BYTES, TOKEN_ID_DTYPE, Encoder, Vocabulary
from starboard.operators.ordering import with_global_row_number
from starboard.storage.scratch import materialize_with_metric

PIECES_PER_LANE = 32_768


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). Only documents
    over the capacity are split; the first piece may be short and the rest are full. Null or empty text yields only
    ``end_id``. Duplicate rows are preserved.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        partial(_tokenize_and_split, vocabulary, capacity, end_id), schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_lane: int = PIECES_PER_LANE
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Pieces are laid out contiguously from offset 0. Length ties
    are broken by a hash of ``doc_id`` and ``piece``, and duplicate rows are placed separately. A null length is
    treated as 0. Raises ``ValueError`` if a piece exceeds the capacity.
    """
    items = pieces.select(
        F.coalesce("length", F.lit(0)).cast("long").alias("length"),
        F.xxhash64("doc_id", "piece").alias("draw"),
        F.monotonically_increasing_id().alias("item"),
        F.struct("*").alias("row"),
    )
    items, (count, max_length) = materialize_with_metric(
        items, F.struct(F.count("*"), F.max("length"))
    )
    if count and max_length > capacity:
        raise ValueError(f"a piece of {max_length} tokens does not fit into {capacity}")
    ranked = with_global_row_number(
        items.drop("row"), ["length", "draw", "item"], "rank"
    ).drop("draw")
    packed = _pack_lanes(
        ranked.withColumn(
            "lane", F.col("rank") % max(math.ceil(count / pieces_per_lane), 1)
        ),
        capacity,
    )
    return unwrap_rows(
        items.select("item", "row").join(packed, "item"),
        {c: F.col(c) for c in ("sequence_id", "offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ordered ``offsets`` and ``doc_ids``."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as indices into ``lengths``, which must be sorted ascending."""
    n_small = bisect_right(lengths, capacity // 3)
    large_items = list(range(n_small, len(lengths)))
    bins = []
    while large_items:
        item = large_items.pop()
        n_candidates = bisect_right(
            large_items, capacity - lengths[item], key=lengths.__getitem__
        )
        bins.append(
            [item, large_items.pop(n_candidates - 1)] if n_candidates else [item]
        )

    free_space = sorted(
        (capacity - sum(lengths[item] for item in items), bin_id)
        for bin_id, items in enumerate(bins)
    )
    for item in reversed(range(n_small)):
        best_fit = bisect_left(free_space, (lengths[item], 0))
        if best_fit == len(free_space):
            free_space.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_id = free_space.pop(best_fit)
        bins[bin_id].append(item)
        insort(free_space, (remaining - lengths[item], bin_id))
    return bins


def _pack_lanes(bucketed: DataFrame, capacity: int) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of each ``item``. A sequence's ID is the rank of its first piece."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("rank")
        lengths = lane["length"].to_pylist()
        ranks = lane["rank"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(lane)), np.int64)
        for items in pack_bins(lengths, capacity):
            offset = 0
            for item in items:
                sequence_ids[item], offsets[item] = ranks[items[0]], offset
                offset += lengths[item]
        return pa.table(
            {"item": lane["item"], "sequence_id": sequence_ids, "offset": offsets}
        )

    return bucketed.groupBy("lane").applyInArrow(
        pack_lane, "item long, sequence_id long, offset long"
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encoder = Encoder(vocabulary)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(texts)), n_pieces)
            piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(n_pieces)[doc_idx]
            end = sizes[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
            length = np.minimum(end, capacity)
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_idx), buffers
                    ).cast(pa.binary()),
                }
            )
