"""Tests for text statistics against SQL and hand-computed values, and for decision list accuracy on held-out data."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa

from starboard.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_quality_rules,
    fit_decision_list,
    learn_quality_rules,
)
from starboard.llm.queries import read_table
from starboard.llm.text_statistics import BASE_COUNTS_SQL, COUNTS, with_statistics
from tests.llm.support import (
    make_corpus,
    keeps_clashing_columns,
    random_text,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan, collect_rows


def test_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0),
        "é 😀 <b>\x0b#": (3, 7, 3, 0, 0),
        "a\n\na\na \n\na": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b c d\ne y": (12, 12, 0, 0, 10),
        "a, b c d e a ,b c d e": (10, 12, 0, 0, 0),
    }
    counts_df = with_statistics(make_corpus(spark, enumerate(expected))).select(
        "text", *COUNTS
    )
    assert {
        text: tuple(counts) for text, *counts in collect_rows(counts_df)
    } == expected


def test_counts_match_reference_sql(spark, sample_dir):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "|", "\r", "\x1c", "é"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)
    ]
    docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .filter("n_chars < 4000")
    )
    docs = docs.union(make_corpus(spark, enumerate(random_texts)))
    expected = (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(BASE_COUNTS_SQL)
        .to_arrow_table()
    )
    assert_same_rows(
        collect_rows(with_statistics(docs).select("doc_id", *COUNTS)),
        collect_rows(expected),
    )


def test_rules_learned_from_noisy_labels_generalize_in_spark(spark):
    def generate_examples(seed: int) -> tuple[dict, np.ndarray]:
        examples = dict(zip("xyz", np.random.default_rng(seed).random((3, 3000))))
        return examples, ~(
            (examples["x"] > 0.9) | (examples["y"] <= 0.3) & (examples["z"] > 0.6)
        )

    examples, is_good = generate_examples(1)
    decision_list = fit_decision_list(
        examples, is_good ^ (np.random.default_rng(2).random(3000) < 0.03)
    )
    assert len(decision_list.rules) <= 4 and sorted(
        map(len, decision_list.rules[:2])
    ) <= [2, 3]

    examples, is_good = generate_examples(3)
    held_out = spark.createDataFrame(pa.table({**examples, "is_good": is_good}))
    assert (
        held_out.filter(f"({decision_list.first_rule_sql()} IS NULL) = is_good").count()
        > 0.985 * 3000
    )


def test_rules_target_good_documents_when_they_are_the_minority_class():
    values = np.arange(100.0)
    assert fit_decision_list({"x": values}, values > 79) == DecisionList(
        ((Condition("x", True, 79.5),),), False
    )


def test_held_out_accuracy_without_python_udfs_or_shuffle(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = apply_quality_rules(
        docs, learn_quality_rules(docs, labels.filter("doc_id % 3 != 0"))
    )
    assert not any(
        operator in physical_plan(predictions)
        for operator in ("Python", "Arrow", "Exchange")
    )
    predicted = {
        row["doc_id"]: row["kept"]
        for row in collect_records(predictions)
        if not row["base_failed"]
    }
    is_correct = [
        predicted[doc_id] == label
        for doc_id, label, _ in collect_rows(labels.filter("doc_id % 3 = 0"))
        if doc_id in predicted
    ]
    assert np.mean(is_correct) > 0.95


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 50_000)
    valid_text = random_text(random.Random(3), 10)
    rows = [
        (1, None),
        (2, ""),
        (None, valid_text),
        (3, valid_text),
        (3, valid_text),
        (4, long_text),
        (5, f"{long_text} {long_text}"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows)).selectExpr(
        "*", "'replaced' AS kept", "'replaced' AS n_words"
    )
    labels = make_df(
        spark,
        [(None, 0), (1, 0), (3, None), (3, 1), (3, 0), (99, 0)],
        "doc_id long, quality int",
    )
    predictions = collect_records(
        apply_quality_rules(docs, learn_quality_rules(docs, labels))
    )
    assert [row["kept"] for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
        False,
    ]
    assert predictions[-1]["n_repeat_words"] == predictions[-1]["n_words"] == 100_000
    assert keeps_clashing_columns(predictions)
