"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

Two lines are similar if the Jaccard similarity of their sets of character shingles reaches a threshold. MinHash
banding generates candidates among the distinct lines, which are then verified on their shingles. Union-find merges
the matches into connected components, and only the first occurrence in each component is kept.

Buckets are not expanded into all pairs. Members are compared with one pivot, which resolves most of them, and only
the outliers left outside the pivot's component are compared with the other members.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.llm.banding import find_shared_buckets
from starboard.llm.documents import wrap_rows, document_key, unwrap_rows
from starboard.llm.union_find import compress_paths, find_roots
from starboard.operators.grouping import union_all
from starboard.operators.lookup import Lookup, lookup, lookup_all
from starboard.operators.screening import KeyBloomFilter
from starboard.session import get_shuffle_partitions, with_default_conf
from starboard.storage.scratch import materialize, self_cleaning

# Larger blocks update their minimum less often, which improves branch prediction. They also generate a longer
# method, which takes the JVM more time and memory to compile. Must be a power of two.
SHINGLES_PER_BLOCK = 32
LINES_PER_TILE_SIDE = 256
SKETCH_WORDS = 16

_DIGEST = ("hash", "check")
_BLOCK = [f"shingle_{position}" for position in range(SHINGLES_PER_BLOCK)]
_SKETCH = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
_UNIT_BYTES = {"UTF-16LE": 2, "UTF-32": 4}
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_TUNING = {
    # Intermediate data is almost all hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    # Use a shuffled hash join to avoid sorting the lines when every partition of the other side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Most stages process only the few similar lines, so task startup would dominate with tiny partitions.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Settings for detecting near-duplicate lines. A line shorter than a shingle is treated as one shingle.

    Lines of similarity ``s`` are compared with probability ``1 - (1 - s ** band_size) ** bands``. By default that
    is 99.7% at 0.8 and 99.997% at 0.9. For larger corpora, raise both ``bands`` and ``band_size`` to reduce
    bucket collisions between unrelated lines.
    """

    threshold: float = 0.8
    shingle_chars: int = 9
    bands: int = 8
    band_size: int = 3


def dedupe_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return all rows with duplicate lines removed from ``text``, adding the original ``n_lines`` and ``n_removed``.

    Lines are split on line feeds. Each component of similar lines keeps the occurrence with the smallest ``doc_id``
    (nulls first) and line number. Blank lines are always kept, a null text stays null and has no lines, and a text that
    loses every line becomes empty. Rows with the same id and text count as one document and get the same result.
    """
    deduped = _apply_line_removals(docs, similarity)
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    return unwrap_rows(
        deduped,
        {"text": F.col("text"), "n_lines": n_lines, "n_removed": F.col("n_removed")},
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate like ``dedupe_lines``, but add no columns and drop documents that become blank."""
    deduped = _apply_line_removals(docs, similarity).filter(
        (F.col("n_removed") == 0) | _has_content(F.col("text"))
    )
    return unwrap_rows(deduped, {"text": F.col("text")})


def _apply_line_removals(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    )
    with with_default_conf(docs.sparkSession, _TUNING):
        removals = _find_lines_to_remove(
            docs.select(document_key(), "text"), similarity
        )
    return (
        wrap_rows(docs)
        .join(removals, "doc_key", "left")
        .withColumn("lines", _split_lines(F.col("row.text")))
        .withColumn(
            "text",
            F.when(F.isnull("removed"), F.col("row.text")).otherwise(
                F.array_join(retained_lines, "\n")
            ),
        )
        .withColumn("n_removed", F.coalesce(F.array_size("removed"), F.lit(0)))
    )


@self_cleaning
def _find_lines_to_remove(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the line numbers to drop, as ``removed``, for each affected ``doc_key``."""
    occurrences = (
        docs.select(
            "doc_key",
            F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line"),
        )
        .filter(_has_content(F.col("line")))
        .withColumns({"hash": F.xxhash64("line"), "check": F.crc32("line")})
    )
    candidates = _find_candidate_lines(occurrences, similarity)
    # Most lines are not candidates, so apply a Bloom filter first to avoid shuffling their text.
    if bloom_filter := KeyBloomFilter.of(candidates, ["hash"]):
        occurrences = bloom_filter.mark(occurrences, "may_repeat").filter("may_repeat")
    # A very frequent line creates a skewed partition here, which adaptive query execution splits.
    candidate_occurrences = materialize(
        occurrences.join(
            candidates.selectExpr(*_DIGEST, "node", "company > 0 AS is_wanted"),
            list(_DIGEST),
        ).selectExpr(
            "node", "doc_key.*", "line_no", "if(is_wanted, line, NULL) AS line"
        )
    )
    texts = (
        candidate_occurrences.filter("line IS NOT NULL")
        .select("node", "line")
        .dropDuplicates(["node"])
    )
    locations = lookup(
        candidate_occurrences.drop("line"),
        _find_components(candidates, texts, similarity),
        ["node"],
    )
    locations = materialize(
        locations.selectExpr(
            "coalesce(root, node) AS root", "struct(doc_id, text_hash, line_no) place"
        )
    )
    return (
        lookup(
            locations,
            locations.groupBy("root").agg(F.min("place").alias("first")),
            ["root"],
            "inner",
        )
        .filter("place != first")
        .groupBy(F.col("place").dropFields("line_no").alias("doc_key"))
        .agg(F.collect_set("place.line_no").alias("removed"))
    )


@self_cleaning
def _find_candidate_lines(
    occurrences: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return one ``node`` per distinct line that repeats or shares ``buckets``. ``company`` sums the bucket sizes."""
    signatures = materialize(
        _compute_line_signatures(occurrences.select(*_DIGEST, "line"), similarity)
    )
    nodes = signatures.selectExpr(
        "hash AS node",
        "check",
        f"array({', '.join(signatures.columns[3:])}) AS buckets",
    )
    members = find_shared_buckets(nodes).selectExpr(
        "node AS hash", "check", "struct(bucket, size) AS shared"
    )
    return (
        union_all(
            [members, signatures.filter("n_copies > 1").select(*_DIGEST, "n_copies")]
        )
        .groupBy(*_DIGEST)
        .agg(F.collect_list("shared"), F.sum("shared.size"), F.max("n_copies"))
        .toDF(*_DIGEST, "buckets", "company", "n_copies")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _compute_line_signatures(
    occurrences: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the digest, ``n_copies`` and per-band LSH buckets of each distinct line."""
    # A shift and a random XOR mask reorder the shingle hashes in one machine instruction.
    rng, minhash_exprs = Random(0), []
    for hash_index in range(similarity.bands * similarity.band_size):
        hash_template = f"shiftleft({{}}, {hash_index % 32}) ^ {rng.getrandbits(63)}L"
        minhash_exprs.append(
            f"min(least({', '.join(map(hash_template.format, _BLOCK))}))"
        )
    buckets = (
        F.expr(
            f"xxhash64({band}, {', '.join(minhash_exprs[band :: similarity.bands])}) AS bucket_{band}"
        )
        for band in range(similarity.bands)
    )
    # UTF-16 halves the bytes to hash. Unlike the UTF-32 verification, it counts a non-BMP character as two.
    blocks = _shingle_blocks(occurrences, similarity, "UTF-16LE")
    return blocks.groupBy(*_DIGEST).agg(
        F.expr("count_if(block_start = 1) AS n_copies"), *buckets
    )


def _shingle_blocks(
    df: DataFrame, similarity: LineSimilarity, encoding: str
) -> DataFrame:
    """Explode ``line`` into one row per block of shingle hashes, padding the last block with the last shingle.

    Unlike a higher-order array function, this supports codegen, and a fixed-width encoding allows random access.
    The shingle code is generated once per position in a block, so it avoids runtime checks: the bytes are
    non-nullable, ``if`` skips the null tracking of ``least``, and offsets are added with ``|``, which cannot overflow.
    """
    unit_bytes = _UNIT_BYTES[encoding]
    shingle_bytes = unit_bytes * similarity.shingle_chars
    passthrough_cols = [name for name in df.columns if name != "line"]
    starts = (
        f"(block_start | {unit_bytes * position})"
        for position in range(SHINGLES_PER_BLOCK)
    )
    hashes = (
        f"xxhash64(substring(units, if({start} < last_start, {start}, last_start), {shingle_bytes})) AS {name}"
        for start, name in zip(starts, _BLOCK)
    )
    return (
        df.select(
            *passthrough_cols,
            F.coalesce(F.encode("line", encoding), F.lit(b"")).alias("units"),
        )
        .selectExpr(
            "*", f"greatest(length(units) - {shingle_bytes - 1}, 1) AS last_start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, last_start, {unit_bytes * SHINGLES_PER_BLOCK})) AS block_start",
        )
        .selectExpr(*passthrough_cols, "block_start", *hashes)
    )


@self_cleaning
def _find_components(
    suspects: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the connected component ``root`` of each non-root ``node``."""
    pairs = materialize(_pivot_pairs(suspects))
    comparisons = materialize(_compare_pairs(pairs, texts, similarity))
    initial_roots = find_roots(
        comparisons.filter("is_linked").selectExpr("node AS a", "pivot AS b")
    )
    outlier_links = _link_outliers(
        _sketch_bucket_members(pairs, comparisons, initial_roots),
        comparisons,
        similarity.threshold,
    )
    return compress_paths(initial_roots.unionByName(find_roots(outlier_links)))


def _pivot_pairs(suspects: DataFrame) -> DataFrame:
    """Pair each ``node`` with each bucket's ``pivot``: the likeliest original, by total bucket size and ``n_copies``.

    ``crowds`` lists the pair's buckets that have more than two members.
    """
    members = suspects.selectExpr(
        "node", "struct(company, n_copies, hash, node) AS rank", "inline(buckets)"
    )
    pivots = members.groupBy("bucket").agg(F.max("rank")["node"].alias("pivot"))
    return (
        lookup(members.drop("rank"), pivots, ["bucket"], "inner")
        .filter("node != pivot")
        .groupBy("node", "pivot")
        .agg(
            F.collect_list(F.when(F.col("size") > 2, F.struct("bucket", "size"))).alias(
                "crowds"
            )
        )
    )


def _compare_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute ``is_linked`` per pair, and the symmetric ``difference`` of its shingles if ``crowds`` is non-empty."""
    pair_cols = ["node", "pivot", "in_crowd"]
    sides = pairs.selectExpr(
        "node",
        "pivot",
        "size(crowds) > 0 AS in_crowd",
        "explode(array(node, pivot)) AS side",
    )
    sides = lookup(sides, texts.toDF("side", "line"), ["side"], "inner")
    blocks = _shingle_blocks(
        sides.repartition(get_shuffle_partitions(pairs.sparkSession), *pair_cols),
        similarity,
        "UTF-32",
    )
    node_shingles, pivot_shingles = (
        f"flatten(collect_list(block) FILTER (WHERE side = {side}))"
        for side in ("node", "pivot")
    )
    total_size = F.expr("2 * n_shingles - size(extra) + size(lacking)")
    diff_size = F.expr("size(extra) + size(lacking)")
    return (
        blocks.withColumn("block", F.array(*_BLOCK))
        .groupBy(*pair_cols)
        .agg(F.expr(node_shingles).alias("own"), F.expr(pivot_shingles).alias("theirs"))
        # array_union preserves order, so one hash set gives the node's shingles, a 0 sentinel, then pivot-only ones.
        .selectExpr(
            *pair_cols,
            "array_except(own, theirs) AS extra",
            "array_union(own || array(0L), theirs) AS either",
        )
        .withColumn("n_shingles", F.expr("int(array_position(either, 0L)) - 1"))
        .withColumn("lacking", F.expr("slice(either, n_shingles + 2, size(either))"))
        .select(
            "node",
            "pivot",
            "n_shingles",
            _is_similar(total_size, diff_size, similarity.threshold).alias("is_linked"),
            F.expr("if(in_crowd, concat(extra, lacking), NULL) AS difference"),
        )
    )


def _sketch_bucket_members(
    pairs: DataFrame, comparisons: DataFrame, initial_roots: DataFrame
) -> DataFrame:
    """Return each member's current ``root`` and a bitmap of its difference from the pivot, for buckets larger than two.

    ``n_hidden`` counts bitmap collisions: shingles whose bit was already set.
    """
    sketch_exprs = (
        F.expr(
            f"bit_or(if(shiftright(shingle, 6) & {SKETCH_WORDS - 1} = {word}, shiftleft(1L, bit), 0L)) AS {name}"
        )
        for word, name in enumerate(_SKETCH)
    )
    sketches = (
        comparisons.filter("difference IS NOT NULL")
        .selectExpr(
            "node",
            "pivot",
            "n_shingles",
            "size(difference) AS n_set",
            "explode_outer(difference) AS shingle",
        )
        .selectExpr("*", "int(shingle & 63) AS bit")
        .groupBy("node", "pivot", "n_shingles", "n_set")
        .agg(*sketch_exprs)
        .withColumn(
            "n_hidden",
            F.expr(" - ".join(["n_set", *(f"bit_count({name})" for name in _SKETCH)])),
        )
    )
    root_lookups = [
        Lookup(initial_roots.toDF(side, f"{side}_root"), [side])
        for side in ("node", "pivot")
    ]
    return materialize(
        lookup_all(
            pairs.join(sketches, ["node", "pivot"]), root_lookups, probe=pairs
        ).selectExpr(
            "inline(crowds)",
            "coalesce(node_root, node) != coalesce(pivot_root, pivot) AS is_stray",
            f"struct(node, pivot, coalesce(node_root, node) AS root, n_shingles, n_hidden, {', '.join(_SKETCH)}) line",
        )
    )


def _link_outliers(
    members: DataFrame, comparisons: DataFrame, threshold: float
) -> DataFrame:
    """Return links ``(a, b)`` between the roots of outliers and of similar members of their buckets.

    The symmetric difference of two lines equals that of their differences from the pivot. Its size is at least the
    Hamming distance between their bitmaps plus the difference in their collision counts. This bound prunes nearly
    all pairs without reading their shingles. Large buckets are split into tiles with a bounded line count per side.
    """
    grid_dims = (
        F.ceil(count / LINES_PER_TILE_SIDE) for count in (F.count("*"), F.max("size"))
    )
    grids = (
        members.filter("is_stray")
        .groupBy("bucket")
        .agg(*grid_dims)
        .toDF("bucket", "height", "width")
    )
    members = lookup(members, materialize(grids), ["bucket"], "inner")
    tiled_outliers = members.filter("is_stray").selectExpr(
        "bucket",
        "pmod(hash(line.node), height) AS y",
        "explode(sequence(0, width - 1)) AS x",
        "line AS a",
    )
    tiled_members = members.selectExpr(
        "bucket",
        "explode(sequence(0, height - 1)) AS y",
        "pmod(hash(line.node), width) AS x",
        "line AS b",
        "is_stray",
    )
    total_size = F.expr("a.n_shingles + b.n_shingles")
    diff_lower_bound = F.expr(
        " + ".join(
            [
                "abs(a.n_hidden - b.n_hidden)",
                *(f"bit_count(a.{n} ^ b.{n})" for n in _SKETCH),
            ]
        )
    )
    candidate_pairs = materialize(
        tiled_outliers.join(tiled_members, ["bucket", "y", "x"])
        .filter("a.root != b.root AND (NOT is_stray OR a.node < b.node)")
        .filter(_is_similar(total_size, diff_lower_bound, threshold))
        .select("a.pivot", "a.node", "b.node", "a.root", "b.root", total_size)
        .toDF("pivot", "node_a", "node_b", "a", "b", "n_both")
        .dropDuplicates(["node_a", "node_b"])
    )
    differences = comparisons.filter("difference IS NOT NULL").select(
        "pivot", "node", "difference"
    )
    diff_lookups = [
        Lookup(
            differences.toDF("pivot", f"node_{side}", f"of_{side}"),
            ["pivot", f"node_{side}"],
        )
        for side in "ab"
    ]
    diff_size = F.expr(
        "size(of_a) + size(of_b) - 2 * size(array_intersect(of_a, of_b))"
    )
    return (
        lookup_all(candidate_pairs, diff_lookups)
        .filter(_is_similar(F.col("n_both"), diff_size, threshold))
        .select("a", "b")
    )


def _is_similar(total_size: Column, diff_size: Column, threshold: float) -> Column:
    """Test the Jaccard threshold in integer arithmetic, given two sets' summed sizes and symmetric difference size."""
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    return diff_size.cast("long") * (denominator + numerator) <= total_size.cast(
        "long"
    ) * (denominator - numerator)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _has_content(text: Column) -> Column:
    return F.ltrim(text, F.lit(_WHITE_SPACE)) != ""
