"""Tests for the CRF against brute-force enumeration and the tagger on held-out texts. All toxic words are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from starboard.llm.crf import ForwardBackward
from starboard.llm.toxicity import drop_toxic, score_toxicity, train_tagger
from tests.llm.support import (
    make_corpus,
    random_words,
    keeps_clashing_columns,
    collect_records,
    with_clashing_columns,
)
from tests.support import make_df

NON_TOXIC_WORDS = [*random_words(random.Random(0), 300), "zorg"]


def random_non_toxic_text(rng: random.Random, count: int) -> str:
    return " ".join(rng.choices(NON_TOXIC_WORDS, k=count))


def offences(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


@pytest.fixture(scope="module")
def tagger(spark):
    """Train a tagger on document-level labels, including many near-duplicates of one toxic text."""
    rng = random.Random(1)

    def random_toxic_text() -> str:
        words = (
            rng.choice(["blarg", f"zorg{suffix}"]) for suffix in random_words(rng, 5)
        )
        return " ".join(f"{word} {random_non_toxic_text(rng, 5)}" for word in words)

    duplicated_text = (
        f"{random_toxic_text()} zorgs zorged zorging teapot kettle saucer spoon"
    )
    texts = [random_non_toxic_text(rng, 80) for _ in range(300)] + [
        f"{random_non_toxic_text(rng, 50)} {random_toxic_text()}" for _ in range(40)
    ]
    texts += [f"{duplicated_text} {random_non_toxic_text(rng, 2)}" for _ in range(20)]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(len(texts))] + [
        (None, 1),
        (0, None),
        (1, 0),
        (9999, 1),
    ]
    return train_tagger(
        make_corpus(spark, enumerate(texts)),
        make_df(spark, labels, "doc_id long, toxic int"),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    scores = np.random.default_rng(1).normal(-coupling, 2, 17)
    bounds = np.array([0, 0, 1, 8, 8, 17])
    marginals, n_pairs = [], 0.0
    for doc_scores in filter(len, np.split(scores, bounds)):
        tag_sequences = np.array(list(product([0, 1], repeat=len(doc_scores))))
        pairs = (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ doc_scores + coupling * pairs)
        marginals += list(weights @ tag_sequences / weights.sum())
        n_pairs += weights @ pairs / weights.sum()
    chain = ForwardBackward(scores, coupling, bounds)
    assert chain.marginals == pytest.approx(
        marginals
    ) and chain.expected_pairs() == pytest.approx(n_pairs)


def test_tags_unseen_inflections_but_not_co_occurring_non_toxic_words(spark, tagger):
    filler = random_non_toxic_text(random.Random(2), 30)
    texts = [
        f"😀 Zorgwxy! {filler} BLARG, {filler} zorgqq",
        f"{filler} zorg teapot kettle saucer spoon",
    ]
    toxic, clean = collect_records(
        score_toxicity(make_corpus(spark, enumerate(texts)), tagger)
    )
    assert offences(toxic) == ["Zorgwxy", "BLARG", "zorgqq"] and toxic["score"] > 0.7
    assert offences(clean) == [] and clean["score"] < 0.1


def test_span_labels_train_tagger_to_flag_bigram_but_not_its_words(spark):
    rng, texts, labels = random.Random(3), [], []
    for doc_id in range(300):
        prefix = random_non_toxic_text(rng, 10)
        phrase = ["soggy turnip", "soggy", "turnip"][doc_id % 3]
        texts.append(f"{prefix} {phrase} {random_non_toxic_text(rng, 10)}")
        labels.append(
            (
                doc_id,
                (
                    []
                    if doc_id % 3
                    else [{"start": len(prefix) + 1, "end": len(prefix) + 13}]
                ),
            )
        )
    docs = make_corpus(spark, enumerate(texts))
    tagger = train_tagger(
        docs,
        make_df(
            spark, labels[30:], "doc_id long, spans array<struct<start: int, end: int>>"
        ),
    )
    held_out = collect_records(score_toxicity(docs.filter("doc_id < 30"), tagger))
    assert list(map(offences, held_out)) == [["soggy turnip"], [], []] * 10
    assert [row["score"] >= 0.3 for row in held_out] == [True, False, False] * 10


def test_handles_edge_case_rows(spark, tagger):
    long_text = random_non_toxic_text(random.Random(4), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "blarg zorgs blarg"),
        (4, "zorg"),
        (4, "zorg"),
        (5, long_text),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [*rows, (6, long_text + " blarg zorg" * 2000)])
    )
    docs = docs.selectExpr("*", "'extra' AS score")
    scored = collect_records(score_toxicity(docs, tagger))
    assert [row["score"] >= 0.3 for row in scored] == [
        False,
        False,
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert (
        0 < scored[0]["score"] == min(row["score"] for row in scored)
        and len(scored[-1]["spans"]) == 2000
    )

    retained_rows = collect_records(drop_toxic(docs, tagger))
    assert [(row["doc_id"], row["score"]) for row in retained_rows] == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 4, 4, 5)
    ]
    assert keeps_clashing_columns(scored + retained_rows)


@pytest.mark.parametrize("n_clean", [0, 10])
def test_mostly_toxic_labels_do_not_cause_false_positives(spark, n_clean):
    rng = random.Random(6)
    docs = make_corpus(
        spark,
        [
            *enumerate(random_non_toxic_text(rng, 50) for _ in range(60)),
            (60, None),
            (61, ""),
        ],
    )
    labels = make_df(
        spark,
        [(doc_id, int(doc_id >= n_clean)) for doc_id in range(40)],
        "doc_id long, toxic int",
    )
    assert drop_toxic(docs, train_tagger(docs, labels)).count() == 62


def test_word_sharing_short_prefix_with_toxic_word_is_not_flagged(spark):
    rng = random.Random(7)
    toxic_phrases = (
        " ".join(f"snorkel{suffix}" for suffix in random_words(rng, 5))
        for _ in range(20)
    )
    texts = [random_non_toxic_text(rng, 80) for _ in range(200)] + [
        f"{random_non_toxic_text(rng, 50)} {phrase}" for phrase in toxic_phrases
    ]
    texts[-1] += " snow and snow"
    labels = make_df(
        spark,
        [(doc_id, int(doc_id >= 200)) for doc_id in range(220)],
        "doc_id long, toxic int",
    )
    tagger = train_tagger(make_corpus(spark, enumerate(texts)), labels)
    toxic, clean = collect_records(
        score_toxicity(
            make_corpus(spark, enumerate(["snorkelwx snorkelyz", "snow snow"])), tagger
        )
    )
    assert toxic["score"] > 0.7 and clean["score"] < 0.1


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "no toxic label"]
)
def test_drops_no_documents_without_toxic_training_examples(spark, labels):
    docs = make_corpus(
        spark,
        [(1, random_non_toxic_text(random.Random(5), 500)), (2, None), (3, "blarg")],
    )
    assert (
        drop_toxic(
            docs, train_tagger(docs, make_df(spark, labels, "doc_id long, toxic int"))
        ).count()
        == 3
    )
