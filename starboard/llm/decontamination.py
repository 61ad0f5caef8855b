"""Detect benchmark passages in training documents using spaced seeds, allowing for word substitutions.

A seed is the hash of the words selected by a mask, so substitutions at the ignored positions do not change it.
Benchmark and corpus seeds are joined, and the context around each hit is compared word by word.

Words are lowercased runs of letters and digits, so punctuation and whitespace are ignored. A size-limited Bloom
filter of the benchmark seeds discards nearly all corpus seeds before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.llm.arrays import Batches, to_list_array, iter_text_slices
from starboard.llm.documents import wrap_rows, document_key, unwrap_rows
from starboard.llm.words import Words, is_letter_or_digit, window_hashes
from starboard.operators.lookup import lookup
from starboard.storage.scratch import (
    materialize,
    materialize_with_metric,
    self_cleaning,
)

FILTER_BITS_PER_SEED = 256
MAX_FILTER_BITS = 2**28
SEEDS_PER_BATCH = 2**15

# The Bloom filter's three probe positions come from different bit ranges of the seed.
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    Items too short for that must match in full, and items shorter than every mask are ignored as common phrases.
    The masks are validated to cover every combination of substituted positions, so there are no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#-###-###", "###--#-###", "###-###--#")

    def __post_init__(self) -> None:
        if any(
            len(mask) > self.window or mask != mask.strip("-") for mask in self.masks
        ):
            raise ValueError(
                "a mask must fit into the window, and start and end with '#'"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.mask_offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def mask_offsets(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, the matching ``item_ids``, and overlap ``spans`` as half-open code point ranges.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A passage shared by several items is attributed to the
    lowest ID. Null and empty texts on either side never match. An item with a null ID can match but is not listed.
    """
    rows = lookup(wrap_rows(docs), _find_overlaps(docs, benchmark, rule), ["doc_key"])
    array_cols = {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    return unwrap_rows(rows, {"contaminated": F.isnotnull("spans"), **array_cols})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    return unwrap_rows(
        lookup(
            wrap_rows(docs),
            _find_overlaps(docs, benchmark, rule).select("doc_key"),
            ["doc_key"],
            "left_anti",
        )
    )


@self_cleaning
def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("long").alias("key"), "text")
    benchmark_seeds = (
        _extract_seeds(items, rule, None)
        .groupBy(
            "seed",
            "words",
            F.least("n_words", F.lit(rule.window - rule.substitutions)).alias(
                "n_needed"
            ),
        )
        .agg(F.min("key").alias("item_id"))
        .withColumnRenamed("words", "item_words")
    )
    benchmark_seeds, n_seeds = materialize_with_metric(benchmark_seeds, F.count("*"))
    candidate_seeds = materialize(
        _extract_seeds(
            docs.select(document_key().alias("key"), "text"),
            rule,
            _build_bloom_filter(benchmark_seeds, n_seeds),
        )
    )

    window_exprs = ", ".join(
        f"{(2**rule.window - 1) << start}L & agreeing" for start in range(rule.lead + 1)
    )
    match_mask_expr = " + ".join(
        f"if(words[{pos}] = item_words[{pos}] AND words[{pos}] != 0, {2**pos}L, 0L)"
        for pos in range(rule.lead + rule.window)
    )
    return (
        lookup(candidate_seeds, benchmark_seeds, ["seed"], "inner")
        .selectExpr(
            "key",
            "item_id",
            "starts",
            "ends",
            "n_needed",
            f"{match_mask_expr} AS agreeing",
        )
        .selectExpr("*", f"explode(array({window_exprs})) AS matched")
        .filter("bit_count(matched) >= n_needed")
        .selectExpr(
            "key AS doc_key",
            "item_id",
            "starts[bit_count((matched & -matched) - 1)] AS start",
            "ends[length(bin(matched)) - 1] AS end",
        )
        .distinct()
        .groupBy("doc_key")
        .agg(
            F.collect_set("item_id").alias("item_ids"),
            F.collect_set(F.struct("start", "end")).alias("spans"),
        )
        .select(
            "doc_key",
            F.sort_array("item_ids").alias("item_ids"),
            _merge_spans(F.col("spans")).alias("spans"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = F.array_append(
            F.slice(acc, 1, F.size(acc) - 1),
            last.withField("end", F.greatest(last["end"], span["end"])),
        )
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.sort_array(spans),
        F.array().cast("array<struct<start: int, end: int>>"),
        merge_or_append,
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter as 64-bit cells. At the size limit, more seeds only raise the false positive rate."""
    n_bits = min(
        2 ** (FILTER_BITS_PER_SEED * max(n_seeds, 1) - 1).bit_length(), MAX_FILTER_BITS
    )
    probe_exprs = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
    )
    nonzero_cells = (
        seeds.selectExpr(f"explode(array({probe_exprs})) AS bit")
        .groupBy(F.expr("bit div 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    cells = np.zeros(n_bits // 64, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, cells: np.ndarray | None
) -> DataFrame:
    """Return each ``seed`` that passes the Bloom filter, with its zero-padded context ``words`` and their offsets."""
    context_fields = "words array<long>, starts array<int>, ends array<int>"
    schema = (
        f"key {dict(texts.dtypes)['key']}, seed long, n_words long, {context_fields}"
    )
    return texts.mapInArrow(partial(_generate_seed_batches, rule, cells), schema)


def _generate_seed_batches(
    rule: OverlapRule, cells: np.ndarray | None, batches: Batches
) -> Batches:
    context_offsets = np.arange(-rule.lead, rule.window)
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = Words(texts, is_letter_or_digit)
            for seed_starts, seeds in _filter_seeds(words, rule, cells):
                text_indices = words.text_of[seed_starts]
                context_indices = seed_starts[:, None] + context_offsets
                clipped_indices = np.clip(
                    context_indices,
                    words.bounds[text_indices, None],
                    words.bounds[text_indices + 1, None] - 1,
                )
                hashes = np.where(
                    context_indices == clipped_indices, words.hashes[clipped_indices], 0
                ).view(np.int64)
                starts, ends = (
                    offsets.astype(np.int32)
                    for offsets in words.offsets(clipped_indices)
                )
                bounds = np.arange(len(seed_starts) + 1) * len(context_offsets)
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows].take(text_indices),
                        "seed": seeds.view(np.int64),
                        "n_words": words.counts[text_indices],
                        "words": to_list_array(hashes.ravel(), bounds),
                        "starts": to_list_array(starts.ravel(), bounds),
                        "ends": to_list_array(ends.ravel(), bounds),
                    }
                )


def _filter_seeds(
    words: Words, rule: OverlapRule, cells: np.ndarray | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of start indices and hashes for seeds that lie within one text and pass the Bloom filter."""
    for mask_index, offsets in enumerate(rule.mask_offsets):
        seeds = window_hashes(words.hashes, offsets) + mask_index
        seed_starts = np.flatnonzero(
            words.text_of[: len(seeds)] == words.text_of[offsets[-1] :]
        )
        for shift in _PROBE_SHIFTS if cells is not None else ():
            bits = (seeds[seed_starts] >> shift) & (64 * len(cells) - 1)
            seed_starts = seed_starts[
                (cells[(bits >> 6).view(np.int64)] >> (bits & 63)) & 1 == 1
            ]
        for start in range(0, len(seed_starts), SEEDS_PER_BATCH):
            chunk = seed_starts[start : start + SEEDS_PER_BATCH]
            yield chunk, seeds[chunk]
