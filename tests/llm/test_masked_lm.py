"""Tests for the window network's gradients and pseudo-likelihood scoring of held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from starboard.llm.masked_lm import TrainingConfig, score_documents, train_masked_model
from starboard.llm.window_network import NetworkShape, ForwardPass
from starboard.llm.words import Words, is_not_space
from tests.llm.support import make_corpus, random_words, with_clashing_columns
from tests.support import collect_rows

SMALL_NETWORK = NetworkShape(n_inputs=64, embedding_size=8, hidden_size=16, branching=8)
TRAINING_CONFIG = TrainingConfig(
    epochs=3, mask_rate=1.0, batch_size=128, learning_rate=0.02, resident_tokens=0
)


def generate_sentences(rng: random.Random, count: int) -> str:
    """Generate synthetic sentences in which each verb agrees with the preceding noun and the following object."""
    topics = rng.choices(range(8), k=count)
    return " ".join(
        f"noun{n} verb{n} object{n} {random_words(rng, 1)[0][:2]}" for n in topics
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    return [generate_sentences(rng, 25) for _ in range(200)]


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_masked_model(
        make_corpus(spark, enumerate(texts)).repartition(3),
        SMALL_NETWORK,
        TRAINING_CONFIG,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, len(SMALL_NETWORK.initial_weights(np.ones(64))))
    contexts = rng.integers(65, size=(50, 4))
    outputs = rng.integers(64, size=50)
    gradient = ForwardPass(SMALL_NETWORK, weights, contexts, outputs).gradient()
    for step in rng.normal(0, 1e-7, (10, len(weights))):
        low, high = (
            ForwardPass(
                SMALL_NETWORK, weights + sign * step, contexts, outputs
            ).log_probabilities
            for sign in (1, -1)
        )
        assert (high - low).mean() / 2 == pytest.approx(gradient @ step, rel=1e-4)


def test_output_probabilities_sum_to_one(model):
    prediction = ForwardPass(
        SMALL_NETWORK, model.weights, np.tile([1, 2, 3, 64], (64, 1)), np.arange(64)
    )
    assert np.exp(prediction.log_probabilities).sum() == pytest.approx(1, abs=1e-5)


def test_scores_match_sum_of_token_log_likelihoods(spark, texts, model):
    def tokenize(text: str) -> list[int]:
        return Words([text], is_not_space).hashes.view(np.int64).tolist()

    counts = Counter(tokenize(" ".join(texts)))
    top_tokens = sorted(counts, key=lambda token: (-counts[token], token))[:32]
    assert len(counts) > 2 * len(model.lexicon.tokens)

    def get_token_id(token: int) -> int:
        return top_tokens.index(token) if token in top_tokens else 32 + token % 32

    def log_likelihood(text: str) -> float:
        padded_ids = [64, 64, *map(get_token_id, tokenize(text)), 64, 64]
        total = 0.0
        for i, token in enumerate(tokenize(text)):
            context = np.array([padded_ids[i : i + 2] + padded_ids[i + 3 : i + 5]])
            bucket_total = 1 + sum(
                count
                for other, count in counts.items()
                if get_token_id(other) == get_token_id(token)
            )
            total += ForwardPass(
                SMALL_NETWORK, model.weights, context, np.array([get_token_id(token)])
            ).log_probabilities[0]
            total += math.log((counts[token] or 1) / bucket_total)
        return total

    eval_texts = [texts[0], texts[1], "noun1 never-seen object1", "verb2"]
    scores = sorted(
        collect_rows(score_documents(make_corpus(spark, enumerate(eval_texts)), model))
    )
    assert [row[2] for row in scores] == pytest.approx(
        list(map(log_likelihood, eval_texts)), rel=1e-5
    )


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark, model):
    rng = random.Random(2)
    fluent = [generate_sentences(rng, 20) for _ in range(10)]
    shuffled = [" ".join(rng.sample(text.split(), 80)) for text in fluent]
    scores = sorted(
        collect_rows(
            score_documents(make_corpus(spark, enumerate(fluent + shuffled)), model)
        )
    )
    perplexities = [row[3] for row in scores]
    assert 5 * max(perplexities[:10]) < min(perplexities[10:])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "word"),
        (3, "a b"),
        (3, "a b"),
        (4, generate_sentences(random.Random(3), 60_000)),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    scores = Counter(collect_rows(score_documents(docs, train_masked_model(docs))))
    assert scores[1, 0, 0.0, None] == scores[2, 0, 0.0, None] == 1
    scored = {
        row[:2]: count
        for row, count in scores.items()
        if row[1] and 1 < row[3] < math.inf
    }
    assert scored == {(None, 1): 1, (3, 2): 2, (4, 240_000): 1}
