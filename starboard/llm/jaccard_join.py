"""Document self-join on the Jaccard similarity of word n-grams, with Bayesian pruning.

MinHash banding generates candidate pairs. Their signatures are compared incrementally, and a pair is pruned as soon
as it is very unlikely to reach the threshold (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing
for fast similarity search", VLDB 2012). Texts are fetched only for the remaining pairs, to verify them on n-grams.

Texts are lowercased and split on whitespace. Documents with the same word sequence are exact duplicates and are
compared only once. A text shorter than an n-gram is treated as one n-gram, and a text without words matches nothing.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.arrays import (
    Batches,
    sizes_to_offsets,
    to_list_array,
    mix_bits64,
    iter_sorted_groups,
    iter_text_slices,
)
from starboard.llm.banding import find_shared_buckets
from starboard.llm.documents import wrap_rows, document_key, unwrap_rows
from starboard.llm.union_find import find_roots
from starboard.llm.words import Words, is_not_space, window_hashes
from starboard.operators.grouping import union_all
from starboard.operators.lookup import lookup
from starboard.session import get_shuffle_partitions
from starboard.storage.scratch import materialize, self_cleaning

VALUES_PER_STEP = 16
# A text that appears in at least this many large buckets is assigned to a cluster (the ``crowd`` column).
CLUSTER_BUCKETS = 4

_ANY_BAND = -1
_MINHASH_DTYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity threshold and LSH settings for the join.

    A pair of similarity ``s`` becomes a candidate with probability ``1 - (1 - s ** band_size) ** bands``. The defaults
    miss 3 in a million at 0.8. A candidate is pruned once its probability of reaching the threshold is below
    ``tolerance``. A task compares two blocks of about ``block_size`` texts at a time, regardless of bucket size.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6
    block_size: int = 128

    def least_matches(self, n_compared: int) -> int:
        """Return how many of the first ``n_compared`` MinHash values must match for a pair to avoid pruning.

        Under a uniform prior, ``m`` matches give the similarity a Beta(m + 1, n_compared - m + 1) posterior. Its
        mass above the threshold is the binomial probability of at most ``m`` successes in ``n_compared + 1`` trials.
        """
        trials, p = n_compared + 1, self.threshold
        pmf = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))


@self_cleaning
def similarity_classes(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return one row per input row with its class, which is its connected component in the similarity graph.

    ``class_id`` is the smallest ``doc_id`` in the class and ``class_size`` is its row count. ``n_links`` counts the
    other rows that are directly similar, including exact duplicates. ``representative_id`` is the smallest id among
    the exact duplicates, under which ``similar_pairs`` lists their pairs.
    """
    signatures = _compute_signatures(docs, join)
    texts = _distinct_texts(signatures)
    verified = _verify_candidates(docs, texts, _tile_all_candidates(texts, join), join)
    # Each tile reports counts and a spanning forest, which avoids materializing every edge of a large class.
    tiles = materialize(verified.select("node", "local_root", "n_links"))
    members = materialize(
        texts.join(find_roots(_spanning_links(tiles)), "node", "left")
        .join(
            tiles.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .selectExpr(
            "digest",
            "least.doc_key.doc_id AS representative_id",
            "n_copies",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        )
    )
    classes = members.groupBy("root").agg(
        F.min("representative_id").alias("class_id"), F.sum("n_copies").alias("n")
    )
    members_with_class = lookup(members, classes, ["root"], "inner")
    return lookup(
        signatures.select("doc_key.doc_id", "digest"), members_with_class, ["digest"]
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(n, 1) AS class_size",
        "coalesce(representative_id, doc_id) AS representative_id",
    )


@self_cleaning
def similar_pairs(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each similar pair of distinct texts once: representatives ``doc_id_a``, ``doc_id_b``, and ``jaccard``."""
    texts = _distinct_texts(_compute_signatures(docs, join))
    links = _verify_candidates(
        docs, texts, _tile_all_candidates(texts, join), join
    ).select("doc_id", F.inline("links"))
    return links.selectExpr(
        "least(doc_id, other) AS doc_id_a",
        "greatest(doc_id, other) AS doc_id_b",
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each class. Identical rows are kept once.

    Link counts are not needed here, so the blocks of a large bucket are first compared only with their neighbours.
    Only the members left outside the bucket's largest component are then compared with all the others.
    """
    return unwrap_rows(
        wrap_rows(docs)
        .dropDuplicates(["doc_key"])
        .join(_select_keys_to_keep(docs, join), "doc_key", "left_semi")
    )


@self_cleaning
def _select_keys_to_keep(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    signatures = _compute_signatures(docs, join)
    texts = _distinct_texts(signatures)
    members = _members(texts, join)
    roots = find_roots(
        _spanning_links(
            _verify_candidates(docs, texts, _tile_buckets(members, join, reach=1), join)
        )
    )
    large_buckets = members.filter(F.col("size") > 2 * join.block_size)
    if not large_buckets.isEmpty():
        outlier_blocks = _tile_outlier_pairs(
            materialize(large_buckets.join(roots, "node", "left")), "root", join
        )
        roots = find_roots(
            _spanning_links(
                _verify_candidates(docs, texts, outlier_blocks, join)
            ).union(roots)
        )
    classes = (
        texts.join(roots, "node", "left")
        .groupBy(F.coalesce("root", "node"))
        .agg(F.min("least").alias("least"))
    )
    return classes.select("least.doc_key").union(
        signatures.filter("digest IS NULL").select("doc_key").distinct()
    )


def _compute_signatures(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    keyed_docs = docs.select(document_key(), "text")
    schema = (
        f"doc_key {dict(keyed_docs.dtypes)['doc_key']}, digest binary, signature binary"
    )
    return materialize(keyed_docs.mapInArrow(partial(_minhash_batches, join), schema))


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    return materialize(
        signatures.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.expr("min(struct(doc_key.doc_id IS NULL AS lacks_id, doc_key)) AS least"),
            F.count("*").alias("n_copies"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _members(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    width = join.band_size * _MINHASH_DTYPE.itemsize
    buckets = (
        f"xxhash64(substring(signature, {band * width + 1}, {width}))"
        for band in range(join.bands)
    )
    members = materialize(
        find_shared_buckets(
            texts.selectExpr("node", f"array({', '.join(buckets)}) AS buckets")
        )
    )
    return members.selectExpr("*", "bigint(NULL) AS crowd")


def _tile_all_candidates(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return block assignments that cover every candidate pair.

    A large cluster of near duplicates fills a bucket in every band. It is tiled only once, keyed by ``crowd``, and
    its buckets handle only pairs with a text outside the cluster. Cluster assignment affects cost, not results.
    """
    members = _members(texts, join)
    is_large = F.col("size") > join.block_size
    large_buckets = members.filter(is_large)
    if large_buckets.isEmpty():
        return _tile_buckets(members, join)
    cluster_nodes = (
        large_buckets.groupBy("node")
        .agg(F.collect_list("bucket").alias("own"))
        .filter(F.size("own") >= CLUSTER_BUCKETS)
    )
    cluster_nodes = cluster_nodes.selectExpr(
        "node", "array_min(own) AS earliest", "explode(own) AS bucket"
    )
    labels = cluster_nodes.groupBy("bucket").agg(F.min("earliest").alias("crowd"))
    labelled_nodes = lookup(
        cluster_nodes, labels, ["bucket"], "inner", probe=large_buckets
    )
    clusters = materialize(
        labelled_nodes.groupBy("node").agg(F.min("crowd").alias("crowd"))
    )

    clusters_with_size = lookup(
        clusters,
        clusters.groupBy("crowd").agg(F.count("*").alias("size")),
        ["crowd"],
        "inner",
    )
    members = members.drop("crowd").join(clusters, "node", "left")
    return union_all(
        [
            _tile_buckets(
                clusters_with_size.selectExpr(
                    "*", "xxhash64(crowd) AS bucket", f"{_ANY_BAND} AS band"
                ),
                join,
            ),
            _tile_buckets(members.filter(~is_large), join),
            _tile_outlier_pairs(materialize(members.filter(is_large)), "crowd", join),
        ]
    )


def _tile_buckets(
    members: DataFrame, join: JaccardJoin, reach: int | None = None
) -> DataFrame:
    """Hash-partition buckets into blocks. ``facing`` lists the blocks to compare: all, or those within ``reach``."""
    span = reach or "n_blocks"
    return (
        members.selectExpr("*", f"ceil(size / {join.block_size}) AS n_blocks")
        .selectExpr("*", "pmod(hash(node), n_blocks) AS block")
        .selectExpr(
            "*",
            f"sequence(greatest(block - {span}, 0), least(block + {span}, n_blocks - 1)) AS facing",
        )
    )


def _tile_outlier_pairs(
    members: DataFrame, group_col: str, join: JaccardJoin
) -> DataFrame:
    """Tile like ``_tile_buckets``, but skip pairs within each bucket's largest ``group_col`` group."""
    grouped = members.withColumn("root", F.coalesce(group_col, "node"))
    group_sizes = grouped.groupBy("bucket", "root").count()
    largest_groups = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    return (
        lookup(grouped, largest_groups, ["bucket"], "inner")
        .filter("largest.count < size")
        .selectExpr(
            "*",
            "root != largest.root AS is_stray",
            f"ceil((size - largest.count) / {join.block_size}) AS n_stray",
            f"ceil(largest.count / {join.block_size}) AS n_settled",
        )
        .selectExpr(
            "*",
            "if(is_stray, pmod(hash(node), n_stray), n_stray + pmod(hash(node), n_settled)) AS block",
        )
        .selectExpr(
            "*", "sequence(0, n_stray + if(is_stray, n_settled, 0) - 1) AS facing"
        )
    )


def _spanning_links(verified: DataFrame) -> DataFrame:
    return verified.selectExpr("node AS a", "local_root AS b")


def _verify_candidates(
    docs: DataFrame, texts: DataFrame, blocks: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return one row per text and tile with verified links. A tile pairs two blocks of a bucket, or one with itself."""
    tiled = (
        blocks.join(texts.select("node", "signature"), "node")
        .withColumn("facing", F.explode("facing"))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least("block", "facing"), F.greatest("block", "facing")
            ),
        )
        .select(
            "tile",
            "node",
            "band",
            "block",
            "facing",
            F.coalesce("crowd", "node").alias("crowd"),
            "signature",
        )
    )
    candidates = _partition_by_tile(tiled).mapInArrow(
        partial(_prune_tile_pairs, join), "tile long, node long, partners array<long>"
    )
    keyed_candidates = candidates.join(
        texts.selectExpr("node", "n_copies", "least.doc_key"), "node"
    )
    source_texts = docs.select(document_key(), "text").dropDuplicates(["doc_key"])
    candidate_texts = keyed_candidates.join(source_texts, "doc_key").withColumn(
        "doc_id", F.col("doc_key.doc_id").cast("long")
    )
    schema = "node long, doc_id long, local_root long, n_links long, links array<struct<other: long, jaccard: double>>"
    return _partition_by_tile(candidate_texts.drop("doc_key")).mapInArrow(
        partial(_verify_tile_pairs, join), schema
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")


def _hash_ngrams(words: Words, ngram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams and each text's offsets into them."""
    padded_hashes, positions = words.padded(ngram_words)
    counts = np.maximum(words.counts - ngram_words + 1, words.counts > 0)
    is_start = np.arange(len(positions)) < (words.bounds[:-1] + counts)[words.text_of]
    return window_hashes(padded_hashes, range(ngram_words))[
        positions[is_start]
    ], sizes_to_offsets(counts)


def _minhash_batches(join: JaccardJoin, batches: Batches) -> Batches:
    multipliers = (
        mix_bits64(
            np.arange(1, join.bands * join.band_size + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            words = Words(texts, is_not_space)
            ngrams, offsets = _hash_ngrams(words, join.ngram_words)
            values, has_words = ngrams.astype(np.uint32), words.counts > 0
            starts = offsets[:-1][has_words]
            minhashes = np.array(
                [
                    np.minimum.reduceat(values * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            signatures = np.zeros((len(texts), len(multipliers)), _MINHASH_DTYPE)
            signatures[has_words] = mix_bits64(minhashes.T.astype(np.uint64))
            digests = [
                (
                    hashlib.blake2b(words.hashes[start:end], digest_size=16).digest()
                    if start < end
                    else None
                )
                for start, end in pairwise(words.bounds)
            ]
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"][row_slice],
                    "digest": pa.array(digests, pa.binary()),
                    "signature": pa.array(
                        [signature.tobytes() for signature in signatures], pa.binary()
                    ),
                }
            )


def _prune_tile_pairs(join: JaccardJoin, batches: Batches) -> Batches:
    """Prune each tile's pairs by signature and yield the remaining nodes with their higher-numbered ``partners``."""
    n_values = join.bands * join.band_size
    steps = [
        (end, join.least_matches(end))
        for end in range(VALUES_PER_STEP, n_values + 1, VALUES_PER_STEP)
    ]
    for tile in iter_sorted_groups(batches, "tile"):
        nodes, band, block, paired_block, cluster = (
            tile[c].to_numpy() for c in ("node", "band", "block", "facing", "crowd")
        )
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), _MINHASH_DTYPE
        ).reshape(len(tile), -1)
        a, b = np.nonzero(np.triu(block[:, None] == paired_block, 1))
        # Assign each pair to its shared cluster, or else to its first matching band, so only one tile processes it.
        bands = signatures.view(f"S{join.band_size * _MINHASH_DTYPE.itemsize}")
        band_matches = bands[a] == bands[b]
        is_assigned = band_matches.any(axis=1) & (
            np.where(cluster[a] == cluster[b], _ANY_BAND, band_matches.argmax(axis=1))
            == band[a]
        )
        a, b = a[is_assigned], b[is_assigned]
        matches = np.zeros(len(a), np.int64)
        for end, min_matches in steps:
            if not len(a):
                break
            values = signatures[:, end - VALUES_PER_STEP : end]
            matches += (values[a] == values[b]).sum(axis=1)
            keep_mask = matches >= min_matches
            a = a[keep_mask]
            b = b[keep_mask]
            matches = matches[keep_mask]
        if len(a):
            candidate_indices = np.union1d(a, b)
            partners = to_list_array(
                nodes[b],
                sizes_to_offsets(
                    np.bincount(a, minlength=len(tile))[candidate_indices]
                ),
            )
            tile_ids = tile["tile"].to_numpy()[candidate_indices]
            yield pa.record_batch(
                {
                    "tile": tile_ids,
                    "node": nodes[candidate_indices],
                    "partners": partners,
                }
            )


def _verify_tile_pairs(join: JaccardJoin, batches: Batches) -> Batches:
    for tile in iter_sorted_groups(batches, "tile"):
        nodes = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        partners = tile["partners"].combine_chunks()
        doc_ids = tile["doc_id"].combine_chunks()
        a = np.repeat(np.arange(len(tile)), partners.value_lengths())
        b = np.searchsorted(nodes, partners.flatten().to_numpy())
        jaccard = _jaccard_similarities(
            tile["text"].combine_chunks(), a, b, join.ngram_words
        )
        is_link = jaccard >= join.threshold
        if not is_link.any():
            continue
        a = a[is_link]
        b = b[is_link]
        jaccard = jaccard[is_link]
        n_links = (
            np.bincount(a, n_copies[b], len(tile))
            + np.bincount(b, n_copies[a], len(tile))
        ).astype(np.int64)
        links = pa.StructArray.from_arrays(
            [doc_ids.take(b), jaccard], ["other", "jaccard"]
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "doc_id": doc_ids,
                "local_root": nodes[_find_local_roots(a, b, len(tile))],
                "n_links": n_links,
                "links": to_list_array(
                    links, sizes_to_offsets(np.bincount(a, minlength=len(tile)))
                ),
            }
        ).filter(n_links > 0)


def _jaccard_similarities(
    texts: pa.Array, a: np.ndarray, b: np.ndarray, ngram_words: int
) -> np.ndarray:
    """Return the exact Jaccard similarity of texts ``a[i]`` and ``b[i]``. Expects ``a`` in ascending order."""
    ngram_sets = []
    for _, text_slice in iter_text_slices(texts):
        ngrams, offsets = _hash_ngrams(Words(text_slice, is_not_space), ngram_words)
        ngram_sets += [
            np.unique(text_ngrams) for text_ngrams in np.split(ngrams, offsets[1:-1])
        ]
    sizes = np.array([len(text_ngrams) for text_ngrams in ngram_sets])
    vocabulary, ngram_ids = np.unique(np.concatenate(ngram_sets), return_inverse=True)
    ngram_sets = np.split(ngram_ids, np.cumsum(sizes)[:-1])
    last_seen_in = np.full(len(vocabulary), -1, np.int32)
    current_left = -1
    intersection_sizes = np.zeros(len(a))
    for pair_index, (left, right) in enumerate(zip(a.tolist(), b.tolist())):
        if left != current_left:
            last_seen_in[ngram_sets[left]] = current_left = left
        intersection_sizes[pair_index] = np.count_nonzero(
            last_seen_in[ngram_sets[right]] == left
        )
    return intersection_sizes / (sizes[a] + sizes[b] - intersection_sizes)


def _find_local_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
    return roots
