"""Tests for spaced-seed decontamination, checked against a brute-force search of all alignments."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from starboard.llm import decontamination
from starboard.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import (
    make_corpus,
    replace_random_words,
    keeps_clashing_columns,
    random_text,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def make_benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


def overlaps(text: str, item: str) -> bool:
    words, item_words = text.split(), item.split()
    for offset in range(-len(item_words), len(words)):
        matches = [
            0 <= offset + i < len(words) and words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if sum(matches) >= 9 and any(
            sum(matches[start:][:13]) >= min(11, len(item_words))
            for start in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize(
    "filter_bits", [2**28, 256], ids=["roomy filter", "full filter"]
)
def test_flagging_of_edited_excerpts_matches_brute_force(
    spark, without_broadcast, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = [random_text(rng, count) for count in (8, 9, 10, 11, 12, 13, 20, 30, 50)]
    texts = []
    for _ in range(400):
        words = rng.choice(items).split()
        excerpt = replace_random_words(
            rng, " ".join(words[rng.choice([0, 0, 1, 3]) :][:20]), rng.randrange(5)
        )
        texts.append(
            f"{random_text(rng, rng.choice([0, 2, 20]))} {excerpt} {random_text(rng, rng.choice([0, 2, 20]))}"
        )
    expected = [
        [item_id for item_id, item in enumerate(items) if overlaps(text, item)]
        for text in texts
    ]
    flagged = flag_contaminated(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert sorted(collect_rows(flagged.select("doc_id", "item_ids"))) == list(
        enumerate(expected)
    )
    assert 100 < sum(map(bool, expected)) < 300


def test_overlap_is_detected_with_any_two_substitutions_but_never_three(spark):
    item_words = [f"word{i}" for i in range(13)]
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (len(case), " ".join("x" if i in case else item_words[i] for i in range(13)))
        for case in cases
    ]
    clean_docs = drop_contaminated(
        make_corpus(spark, rows), make_benchmark(spark, [(0, " ".join(item_words))])
    )
    assert_same_rows(collect_rows(clean_docs), [row for row in rows if row[0] == 3])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("#######",))


def test_edge_case_rows(spark):
    rng = random.Random(2)
    item = random_text(rng, 30)
    null_id_item = random_text(rng, 15)
    long_text = random_text(rng, 200_000)
    reformatted = item.upper().replace(" ", ",\n")
    items = [(7, item), (5, item), (5, item), (None, null_id_item), (8, None), (9, "")]
    cases = [
        ((1, None), ((), ())),
        ((2, ""), ((), ())),
        ((None, f"😀 {reformatted}."), ((5,), (reformatted,))),
        ((3, null_id_item), ((), (null_id_item,))),
        ((3, null_id_item), ((), (null_id_item,))),
        ((3, "a clean text under the same id"), ((), ())),
        ((4, f"{item} {long_text} {item}"), ((5,), (item, item))),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [row for row, _ in cases])
    ).selectExpr("*", "0 AS spans")
    flagged = collect_records(
        flag_contaminated(docs, with_clashing_columns(make_benchmark(spark, items)))
    )
    assert keeps_clashing_columns(flagged) and all(
        row["contaminated"] == bool(row["spans"]) for row in flagged
    )
    passages = [
        tuple(row["text"][span["start"] : span["end"]] for span in row["spans"])
        for row in flagged
    ]
    assert_same_rows(
        [
            (row["doc_id"], tuple(row["item_ids"]), doc_passages)
            for row, doc_passages in zip(flagged, passages)
        ],
        [(row[0], *expected) for row, expected in cases],
    )
