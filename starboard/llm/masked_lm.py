"""Pseudo-likelihood scoring of documents with a masked language model trained on the corpus itself.

Each token is masked in turn and predicted from its context on both sides, and the log-probabilities are summed
(Salazar et al., "Masked language model scoring", ACL 2020). Texts are lowercased and tokenized on whitespace.

The vocabulary is unbounded. The most frequent tokens have dedicated network outputs. All others are hashed into the
remaining outputs and share each output's probability in proportion to their counts, which are stored in a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.arrays import (
    Adam,
    Batches,
    sizes_to_offsets,
    to_list_array,
    find_sorted_indices,
    iter_text_slices,
)
from starboard.llm.window_network import NetworkShape, ForwardPass
from starboard.llm.words import Words, is_not_space
from starboard.operators.lookup import lookup
from starboard.storage.scratch import materialize

EXAMPLES_PER_PASS = 2048
WEIGHTS_PER_ROW = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch, tasks train on a new ``mask_rate`` sample of tokens and the weights are averaged.

    Tasks hold the counts of the top ``resident_tokens`` tokens in memory and join for the rest. Scores are unaffected.
    """

    epochs: int = 2
    mask_rate: float = 0.08
    batch_size: int = 1024
    learning_rate: float = 0.005
    resident_tokens: int = 2**18


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the most frequent tokens, with ranks and counts. An extra entry covers all other tokens."""

    tokens: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    def entries_of(self, words: Words) -> np.ndarray:
        encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
        return find_sorted_indices(self.tokens, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``output_counts`` holds each output's frequency, with add-one smoothing for unseen tokens."""

    shape: NetworkShape
    weights: np.ndarray
    lexicon: Lexicon
    output_counts: np.ndarray
    token_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Count all tokens and train on all texts. Only fixed-size model arrays are collected to the driver."""
    texts = docs.select("text")
    counts = materialize(
        texts.mapInArrow(_count_token_hashes, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    n_resident = max(training.resident_tokens, shape.n_inputs, shape.n_outputs)
    tokens, frequencies = _most_frequent_tokens(counts, n_resident)
    ranks = np.argsort(tokens)
    lexicon = Lexicon(
        tokens[ranks], np.append(ranks, n_resident), np.append(frequencies[ranks], 1)
    )

    n_dedicated = shape.n_outputs // 2
    output_counts = np.ones(shape.n_outputs)
    for output, total in (
        counts.groupBy(
            n_dedicated + F.pmod("token", F.lit(shape.n_outputs - n_dedicated))
        )
        .sum("n")
        .collect()
    ):
        output_counts[output] += total
    for rank, (token, frequency) in enumerate(zip(tokens[:n_dedicated], frequencies)):
        output_counts[
            [rank, n_dedicated + token % (shape.n_outputs - n_dedicated)]
        ] += (frequency, -frequency)

    weights = shape.initial_weights(output_counts)
    for epoch in range(training.epochs):
        train_fn = partial(_train_partition, shape, weights, lexicon, training, epoch)
        averaged_chunks = (
            texts.mapInArrow(
                train_fn, "start long, n_examples double, weights array<float>"
            )
            .groupBy("start")
            .agg(
                Summarizer.mean(array_to_vector(F.col("weights")), F.col("n_examples"))
            )
            .collect()
        )
        weights = weights.copy()
        for start, mean in averaged_chunks:
            weights[start : start + len(mean)] = mean.toArray()
    return MaskedModel(shape, weights, lexicon, output_counts, counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` (lower is more likely) per input row.

    Uses natural logarithms. A text without tokens has a log-likelihood of 0 and a null perplexity. Tokens not seen
    in training are given a count of one.
    """
    score_fn = partial(
        _score_partition, model.shape, model.weights, model.lexicon, model.output_counts
    )
    schema = (
        "doc_id long, n_tokens long, log_likelihood double, rare_tokens array<long>"
    )
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_fn, schema
    )
    scored = materialize(scored.withColumn("row_id", F.monotonically_increasing_id()))
    rare_tokens = scored.select("row_id", F.explode("rare_tokens").alias("token"))
    rare_counts = lookup(
        rare_tokens, model.token_counts.filter("n > 1"), ["token"], "inner"
    )
    return (
        scored.join(
            rare_counts.groupBy("row_id").agg(F.sum(F.log("n")).alias("rare_share")),
            "row_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_tokens",
            "log_likelihood + coalesce(rare_share, 0) AS log_likelihood",
        )
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens")))
    )


def _most_frequent_tokens(
    counts: DataFrame, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``top_k`` tokens and counts, most frequent first. A histogram prefilters tokens that are too rare."""
    binned_counts = counts.withColumn("level", F.floor(8 * F.log2("n")))
    min_level = n_above = 0
    for level, n_tokens in sorted(
        binned_counts.groupBy("level").count().collect(), reverse=True
    ):
        if n_above < top_k:
            min_level, n_above = level, n_above + n_tokens
    top_tokens = (
        binned_counts.filter(F.col("level") >= min_level)
        .orderBy(F.desc("n"), "token")
        .limit(top_k)
        .toArrow()
    )
    return top_tokens["token"].to_numpy(), top_tokens["n"].to_numpy()


def _count_token_hashes(batches: Batches) -> Batches:
    for batch in batches:
        hashes = [
            Words(texts, is_not_space).hashes.view(np.int64)
            for _, texts in iter_text_slices(batch["text"])
        ]
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(hashes, pa.int64())).flatten(),
            ["token", "n"],
        )


def _build_examples(
    shape: NetworkShape, words: Words, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context window's input ids and the target output id for each token."""

    def encode_tokens(vocab_size: int) -> np.ndarray:
        n_dedicated = vocab_size // 2
        return np.where(
            ranks < n_dedicated,
            ranks,
            n_dedicated + words.hashes.view(np.int64) % (vocab_size - n_dedicated),
        )

    padded_ids, positions = words.padded(
        shape.reach, encode_tokens(shape.n_inputs), filler=shape.n_inputs
    )
    context_offsets = [*range(-shape.reach, 0), *range(1, shape.reach + 1)]
    return padded_ids[positions[:, None] + context_offsets], encode_tokens(
        shape.n_outputs
    )


def _train_partition(
    shape: NetworkShape,
    weights: np.ndarray,
    lexicon: Lexicon,
    training: TrainingConfig,
    epoch: int,
    batches: Batches,
) -> Batches:
    weights, n_examples = weights.copy(), 0
    optimizer = Adam(weights, training.learning_rate)
    rng = np.random.default_rng(epoch)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            words = Words(texts, is_not_space)
            contexts, targets = _build_examples(
                shape, words, lexicon.ranks[lexicon.entries_of(words)]
            )
            masked_indices = rng.permutation(
                np.flatnonzero(rng.random(len(targets)) < training.mask_rate)
            )
            n_examples += len(masked_indices)
            for minibatch in filter(
                len,
                np.array_split(
                    masked_indices, max(len(masked_indices) // training.batch_size, 1)
                ),
            ):
                optimizer.step(
                    ForwardPass(
                        shape, weights, contexts[minibatch], targets[minibatch]
                    ).gradient()
                )
    if n_examples:
        starts = np.arange(0, len(weights), WEIGHTS_PER_ROW)
        chunks = to_list_array(weights, np.append(starts, len(weights)))
        yield pa.record_batch(
            {
                "start": starts,
                "n_examples": np.full(len(starts), float(n_examples)),
                "weights": chunks,
            }
        )


def _score_partition(
    shape: NetworkShape,
    weights: np.ndarray,
    lexicon: Lexicon,
    output_counts: np.ndarray,
    batches: Batches,
) -> Batches:
    """Yield partial scores. The caller must still add the log counts of the ``rare_tokens``."""
    log_counts = np.log(lexicon.counts)
    log_output_counts = np.log(output_counts)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            words = Words(texts, is_not_space)
            entries = lexicon.entries_of(words)
            contexts, targets = _build_examples(shape, words, lexicon.ranks[entries])
            log_probs = log_counts[entries] - log_output_counts[targets]
            for start in range(0, len(log_probs), EXAMPLES_PER_PASS):
                minibatch = slice(start, start + EXAMPLES_PER_PASS)
                log_probs[minibatch] += ForwardPass(
                    shape, weights, contexts[minibatch], targets[minibatch]
                ).log_probabilities
            is_rare = entries < 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": words.counts,
                    "log_likelihood": words.sum_per_text(log_probs),
                    "rare_tokens": to_list_array(
                        words.hashes.view(np.int64)[is_rare],
                        sizes_to_offsets(is_rare)[words.bounds],
                    ),
                }
            )
