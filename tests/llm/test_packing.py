"""Tests for sequence packing: lossless token round trips and packing efficiency."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starboard.llm.packing import (
    assemble_sequences,
    pack_bins,
    pack_pieces,
    tokenize_into_pieces,
)
from starboard.llm.tokens import TOKEN_ID_DTYPE, load_vocabulary
from tests.llm.support import (
    make_corpus,
    keeps_clashing_columns,
    library_ids,
    random_text,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

PIECE_SCHEMA = "doc_id long, piece int, length long"


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    return [
        [lengths[index] for index in indices]
        for indices in pack_bins(lengths, capacity)
    ]


def count_sequences(packed: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(packed, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"] or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_pairs_large_items_and_packs_small_items_by_best_fit():
    assert pack_lengths([2, 5, 25, 33, 34, 40, 55, 60, 70], 100) == [
        [70, 25, 5],
        [60, 40],
        [55, 34, 2],
        [33],
    ]


def test_greedy_matching_of_large_items_is_optimal():
    def min_bin_count(lengths: list[int]) -> int:
        if not lengths:
            return 0
        first, *rest = lengths
        rest_after_pairing = (
            rest[:i] + rest[i + 1 :]
            for i, other in enumerate(rest)
            if first + other <= 100
        )
        return 1 + min(map(min_bin_count, [rest, *rest_after_pairing]))

    rng = random.Random(1)
    for _ in range(200):
        lengths = sorted(rng.randint(34, 75) for _ in range(8))
        assert len(pack_lengths(lengths, 100)) == min_bin_count(lengths)


def test_parallel_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, min(int(rng.lognormvariate(6.3, 0.9)) + 1, 2048))
        for doc_id in range(6000)
    ] + [(None, None, None)]
    pieces = with_clashing_columns(make_df(spark, rows, PIECE_SCHEMA))
    packed = collect_records(pack_pieces(pieces, 2048, pieces_per_lane=1000))
    assert len(packed) == len(rows) and keeps_clashing_columns(packed)
    assert count_sequences(packed, 2048) <= 1.005 * math.ceil(
        sum(row[2] or 0 for row in rows) / 2048
    )
    repacked = collect_records(
        pack_pieces(pieces.repartition(5), 2048, pieces_per_lane=1000)
    )
    assert_same_rows(
        *([tuple(row.values()) for row in result] for result in (packed, repacked))
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(make_df(spark, [(1, 0, 9)], PIECE_SCHEMA), 8)


def test_edge_case_rows_round_trip_through_sequences(spark):
    rng = random.Random(3)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a<|endoftext|>b"),
    ]
    rows += [
        (5, " a" * 63),
        (6, " a" * 64),
        (7, " a" * 127),
        (8, random_text(rng, 20_000)),
    ]
    packed = pack_pieces(
        tokenize_into_pieces(
            with_clashing_columns(make_corpus(spark, rows)), load_vocabulary(), 64, 0
        ),
        64,
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    packed = collect_records(packed)
    assert count_sequences(packed, 64) == len(sequences)

    def read_piece(row: dict) -> tuple:
        ids = np.frombuffer(sequences[row["sequence_id"]], TOKEN_ID_DTYPE)[
            row["offset"] :
        ][: row["length"]]
        return row["doc_id"], row["piece"], row["start"], tuple(ids.tolist())

    expected = []
    for doc_id, text in rows:
        ids = (*library_ids(text), 0)
        bounds = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert_same_rows(map(read_piece, packed), expected)
