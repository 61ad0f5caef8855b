"""Tests for the n-gram Jaccard join, checked against a brute-force comparison of all document pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starboard.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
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
from tests.support import assert_same_rows, collect_rows

SMALL_BLOCK_JOIN = JaccardJoin(block_size=7)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Texts with near-threshold clusters, a chain, exact duplicates, a shared passage and a pair at exactly 0.8."""
    rng = random.Random(1)
    corpus = [
        replace_random_words(rng, text, rng.randrange(6))
        for text in (random_text(rng, 120), random_text(rng, 300))
        for _ in range(60)
    ]
    corpus.append(random_text(rng, 200))
    for _ in range(20):
        corpus.append(replace_random_words(rng, corpus[-1], 3))
    passage = random_text(rng, 80)
    words = random_text(rng, 54).split()
    corpus += [f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(60)]
    corpus += [" ".join(words), " ".join(words[:44]), "\n".join(words).upper()]
    rng.shuffle(corpus)
    return corpus


@pytest.fixture(scope="module")
def links(texts) -> dict[tuple[int, int], float]:
    tokenized = [text.lower().split() for text in texts]
    return all_similar_pairs(
        {
            n: set(zip(*(words[start:] for start in range(5))))
            for n, words in enumerate(tokenized)
        },
        0.8,
    )


def test_classes_and_link_counts_match_brute_force(
    spark, texts, links, without_broadcast
):
    components = connected_components(range(len(texts)), links)
    n_links = Counter(doc for pair in links for doc in pair)
    result = similarity_classes(
        make_corpus(spark, enumerate(texts)), SMALL_BLOCK_JOIN
    ).drop("representative_id")
    assert sorted(collect_rows(result)) == [
        (doc, min(members), n_links[doc], len(members))
        for doc, members in components.items()
    ]


def test_keeps_one_document_per_class_with_small_blocks(spark, texts, links):
    deduplicated = drop_near_duplicates(
        make_corpus(spark, enumerate(texts)), JaccardJoin(block_size=3)
    )
    expected_ids = {
        min(members)
        for members in connected_components(range(len(texts)), links).values()
    }
    assert sorted(collect_rows(deduplicated)) == [
        (doc, texts[doc]) for doc in sorted(expected_ids)
    ]


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, texts, links):
    tokenized = [text.lower().split() for text in texts]
    representatives = {tokenized.index(words) for words in tokenized}
    expected = [
        (*pair, similarity)
        for pair, similarity in links.items()
        if representatives.issuperset(pair)
    ]
    assert 0.8 in links.values()
    assert_same_rows(
        collect_rows(
            similar_pairs(make_corpus(spark, enumerate(texts)), SMALL_BLOCK_JOIN)
        ),
        expected,
    )


@pytest.mark.parametrize("compared", [16, 64, 160])
def test_pairs_are_pruned_exactly_when_posterior_is_below_tolerance(compared):
    join = JaccardJoin()
    similarity = (np.arange(200_000) + 0.5) / 200_000

    def compute_posterior(matches: int) -> float:
        likelihood = similarity**matches * (1 - similarity) ** (compared - matches)
        return likelihood[similarity >= join.threshold].sum() / likelihood.sum()

    min_matches = join.least_matches(compared)
    assert (
        compute_posterior(min_matches - 1)
        < join.tolerance
        <= compute_posterior(min_matches)
    )


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 200_000)
    cases = [
        ((1, None), (1, 0, 1)),
        ((2, ""), (2, 0, 1)),
        ((3, " \n"), (3, 0, 1)),
        ((None, "two words"), (4, 2, 3)),
        ((4, "Two  words"), (4, 2, 3)),
        ((4, "Two  words"), (4, 2, 3)),
        ((5, "two words more"), (5, 0, 1)),
        ((5, "another text under the same id"), (5, 0, 1)),
        ((7, long_text), (6, 1, 2)),
        ((6, f"{long_text} end"), (6, 1, 2)),
    ]
    rows = [row for row, _ in cases]
    docs = with_clashing_columns(make_corpus(spark, rows))
    expected = [(row[0], *result) for row, result in cases]
    assert_same_rows(
        collect_rows(similarity_classes(docs).drop("representative_id")), expected
    )

    deduplicated = collect_records(drop_near_duplicates(docs))
    assert keeps_clashing_columns(deduplicated)
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduplicated],
        {row for row in rows if row[0] not in (None, 7)},
    )
