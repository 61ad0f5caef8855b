"""Tests for fuzzy line deduplication, checked against a brute-force comparison of all line pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starboard.llm import line_dedup
from starboard.llm.banding import find_shared_buckets
from starboard.llm.line_dedup import LineSimilarity, dedupe_lines, drop_repeated_lines
from starboard.llm.union_find import find_roots
from starboard.session import configured
from tests.llm.support import (
    all_similar_pairs,
    connected_components,
    make_corpus,
    replace_random_words,
    keeps_clashing_columns,
    random_text,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan, collect_rows


def brute_force_dedup(texts: list[str], similarity: LineSimilarity) -> list[str]:
    width = similarity.shingle_chars
    lines = {line for text in texts for line in text.split("\n")}
    shingles = {
        line: {
            line[start : start + width]
            for start in range(max(len(line) - width + 1, 1))
        }
        for line in lines
    }
    components = connected_components(
        lines, all_similar_pairs(shingles, similarity.threshold)
    )
    seen = set()
    results = []
    for text in texts:
        unique_lines = []
        for line in text.split("\n"):
            if components[line] not in seen:
                seen.add(components[line])
                unique_lines.append(line)
        results.append("\n".join(unique_lines))
    return results


def test_near_threshold_clusters_and_chains_match_brute_force(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LINES_PER_TILE_SIDE", 8)
    rng = random.Random(1)
    originals = [random_text(rng, count) for count in (30, 60, 120)]
    lines = [
        replace_random_words(rng, line, rng.randrange(9))
        for line in originals
        for _ in range(80)
    ]
    for _ in range(3):
        lines.append(random_text(rng, 60))
        for _ in range(25):
            lines.append(replace_random_words(rng, lines[-1], 2))
    lines += [random_text(rng, rng.randint(1, 40)) for _ in range(100)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]

    result = dedupe_lines(make_corpus(spark, enumerate(texts)))
    assert "Python" not in physical_plan(result)
    assert sorted(collect_rows(result.select("doc_id", "text"))) == list(
        enumerate(brute_force_dedup(texts, LineSimilarity()))
    )


def test_finds_near_duplicates_that_do_not_match_the_bucket_pivot(spark):
    rng = random.Random(2)
    prefix = random_text(rng, 150)
    suffixes = [random_text(rng, 40) for _ in range(12)]
    texts = [
        f"{prefix} {suffix}{punctuation}" for suffix in suffixes for punctuation in ".!"
    ]
    single_band = LineSimilarity(bands=1, band_size=1)
    deduplicated = drop_repeated_lines(
        make_corpus(spark, enumerate(texts)), single_band
    )
    assert sorted(collect_rows(deduplicated)) == list(enumerate(texts))[::2]


def test_edge_case_rows(spark):
    long_line = random_text(random.Random(3), 40_000)
    emojis = "".join(map(chr, range(0x1F600, 0x1F640)))
    cases = [
        ((None, "shared\nno id"), ("shared\nno id", 2, 0)),
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 1, 0)),
        ((3, "a\n\n \na\n\nshared"), ("a\n\n \n", 6, 2)),
        ((4, "twice\ntwice"), ("twice", 2, 1)),
        ((4, "twice\ntwice"), ("twice", 2, 1)),
        ((4, "same id\na"), ("same id", 2, 1)),
        ((5, f"{long_line}\n{emojis}"), (f"{long_line}\n{emojis}", 2, 0)),
        ((6, f"{long_line} more\n{emojis}!"), ("", 2, 2)),
        ((7, f"{'ha ' * 10}\n{'ha ' * 5000}"), ("ha " * 10, 2, 1)),
    ]
    docs = with_clashing_columns(make_corpus(spark, [row for row, _ in cases]))
    result = collect_records(
        dedupe_lines(docs.selectExpr("*", "'replaced' AS n_lines"))
    )
    assert keeps_clashing_columns(result)
    assert_same_rows(
        [
            (row["doc_id"], row["text"], row["n_lines"], row["n_removed"])
            for row in result
        ],
        [(row[0], *expected) for row, expected in cases],
    )


def test_signature_codegen_stays_below_jit_method_size_limit(spark, capsys):
    lines = spark.range(9).selectExpr(
        "id AS hash", "id AS check", "nullif(string(id), '') AS line"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        line_dedup._compute_line_signatures(lines, LineSimilarity()).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_skewed_bucket_is_counted_without_a_window(spark):
    skewed_key = "if(id % 3 = 0, -1, id)"
    pair_key = "if(id IN (1, 2), -1, id)"
    nodes = spark.range(30_000).selectExpr(
        "id AS node", f"array(xxhash64({pair_key}), xxhash64({skewed_key})) AS buckets"
    )
    members = find_shared_buckets(
        nodes.selectExpr("node", "buckets || buckets AS buckets")
    )
    assert "BroadcastHashJoin" in physical_plan(members)
    expected = [
        (1, 0, 2),
        (2, 0, 2),
        *((node, 1, 10_000) for node in range(0, 30_000, 3)),
    ]
    assert_same_rows(collect_rows(members.drop("bucket")), expected)


def test_union_find_on_a_long_chain_a_star_and_a_random_graph(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    roots = collect_rows(find_roots(make_df(spark, edges, "a long, b long")))
    assert sorted(roots) == sorted(
        (node, min(members))
        for node, members in expected.items()
        if node != min(members)
    )


def test_lines_without_candidate_matches_are_filtered_before_the_shuffle(
    spark, monkeypatch
):
    original_materialize = line_dedup.materialize
    plans = []

    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", record_plan_and_materialize)
    rng = random.Random(7)
    footer = random_text(rng, 20)
    texts = [f"{random_text(rng, 30)}\n{footer}" for _ in range(40)]
    result = dedupe_lines(make_corpus(spark, enumerate(texts)))
    assert sorted(collect_rows(result.select("doc_id", "text"))) == list(
        enumerate(brute_force_dedup(texts, LineSimilarity()))
    )
    assert any(re.search(r"Condition : .*_bits#", plan) for plan in plans)


def test_blocks_hash_every_shingle_without_overflow_checks(spark, capsys):
    text = random_text(random.Random(8), 40)
    lines = spark.range(1, 150).select(
        F.col("id").alias("n_chars"), F.left(F.lit(text), "id").alias("line")
    )
    for encoding in ("UTF-16LE", "UTF-32"):
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            blocks = line_dedup._shingle_blocks(lines, LineSimilarity(), encoding)
            blocks.explain("codegen")
        assert capsys.readouterr().out.count("addExact") < line_dedup.SHINGLES_PER_BLOCK
        actual = blocks.select("n_chars", F.explode(F.array(*line_dedup._BLOCK)))
        shingle_starts = lines.selectExpr(
            "*", "explode(sequence(1, greatest(length(line) - 8, 1))) AS start"
        )
        expected = shingle_starts.selectExpr(
            "n_chars", f"xxhash64(encode(substring(line, start, 9), '{encoding}'))"
        )
        assert set(collect_rows(actual)) == set(collect_rows(expected))
