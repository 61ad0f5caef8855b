"""Toxic span tagging with a conditional random field (CRF), and document scoring based on its marginals.

Tokens are lowercased runs of letters and digits. Their features are the word and its stems, so unseen inflections
of a toxic word are also detected. With only document-level labels, token labels are inferred first: a small set of
cue words and stems that covers the toxic documents is selected and used to tag the tokens in those documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starboard.llm.arrays import (
    Adam,
    Batches,
    sizes_to_offsets,
    to_list_array,
    find_sorted_indices,
    iter_text_slices,
)
from starboard.llm.crf import ForwardBackward, Crf, batch_bounds, fit_crf
from starboard.llm.documents import (
    sample_labelled_documents,
    unwrap_rows,
    apply_text_udf,
)
from starboard.llm.words import Words, is_letter_or_digit

STEM_LENGTHS = range(3, 9)
DEFAULT_THRESHOLD = 0.3

# A word or stem can be a cue only if at least this fraction of the documents containing it are toxic.
CUE_PRECISION = 0.8
# Drop a stem if a longer one covers this fraction of its occurrences, since the rest may be unrelated words.
STEM_COVERAGE = 0.8
# A toxic document counts as covered once cues match this many distinct words in it.
MAX_EXPLAINING_WORDS = 3
# Ignore marginals up to this value. Otherwise their sum would flag any sufficiently long text as toxic.
NOISE_RATE = 0.05
# Maximum score for a text with no evidence of toxicity, regardless of the class balance of the labels.
MAX_BASE_SCORE = 0.05

_TRAINING_SLICE_BYTES = 2**18
_UNTRAINED_CALIBRATION = (-4.0, 1.0, 1.0)
_MODEL_SCHEMA = "features array<long>, weights array<double>, bias double, coupling double, calibration array<double>"
_RESULT_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF with its sorted feature hashes and the logistic regression weights used to score documents."""

    features: np.ndarray
    crf: Crf
    calibration: np.ndarray

    def tag(self, texts: Sequence[str]) -> pa.StructArray:
        words = Words(texts, is_letter_or_digit)
        features, word_ids = _extract_features(words)
        scores = self.crf.scores(find_sorted_indices(self.features, features))[word_ids]
        marginals = ForwardBackward(scores, self.crf.coupling, words.bounds).marginals
        doc_scores = _sigmoid(
            _summarize_marginals(marginals, words.bounds) @ self.calibration
        )
        return pa.StructArray.from_arrays(
            [doc_scores, _extract_spans(words, marginals)], ["score", "spans"]
        )


def train_tagger(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_characters: int = 16_000_000,
) -> ToxicityTagger:
    """Fit a tagger on a sample of the labelled documents, capped by both limits. Only the weights are collected.

    ``labels`` has a ``doc_id`` and either ``spans`` (an array of toxic ``start`` and ``end`` offsets in code points)
    or ``toxic`` (0 or 1). Without toxic examples, no text is classified as toxic. A text with no suspicious tokens
    is never classified as toxic, even if nearly all labels are 1, e.g. when only reported documents are labelled.
    """
    has_spans = "spans" in labels.columns
    sample = sample_labelled_documents(
        docs, labels, "spans" if has_spans else "toxic", max_documents
    )
    sample = sample.filter(F.length("text") <= max_characters)
    cum_chars = F.sum(F.length("text")).over(Window.orderBy("draw"))
    sample = (
        sample.withColumn("so_far", cum_chars)
        .filter(F.col("so_far") <= max_characters)
        .select("text", "label")
    )
    schema = to_arrow_schema(sample.schema)

    def fit(batches: Batches) -> Batches:
        tagger = _fit_tagger(
            pa.Table.from_batches([batch.cast(schema) for batch in batches], schema),
            has_spans,
        )
        arrays = {
            "features": tagger.features.view(np.int64),
            **asdict(tagger.crf),
            "calibration": tagger.calibration,
        }
        yield pa.RecordBatch.from_pylist([arrays])

    model_rows = sample.coalesce(1).mapInArrow(fit, _MODEL_SCHEMA).collect()
    if not model_rows:
        return _fit_tagger(schema.empty_table(), has_spans)
    [(features, weights, bias, coupling, calibration)] = model_rows
    crf = Crf(np.array(weights), bias, coupling)
    return ToxicityTagger(
        np.array(features, np.int64).view(np.uint64), crf, np.array(calibration)
    )


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the toxic ``spans``. Uses only the text and requires no shuffle.

    A span is a run of tokens that each have a toxicity probability above 0.5. It has ``start`` and ``end`` offsets in
    code points and a mean ``probability``. Null and empty texts get no spans and the tagger's minimum score.
    """

    def tag_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            tagger.tag(texts)
            for column in columns
            for _, texts in iter_text_slices(column)
        )

    return apply_text_udf(docs, tag_batches, _RESULT_SCHEMA)


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), tagger)
    return unwrap_rows(scored.filter(F.col("score") < threshold))


def _fit_tagger(sample: pa.Table, has_spans: bool) -> ToxicityTagger:
    features, word_ids, bounds = _extract_features_batched(
        sample["text"].combine_chunks()
    )
    is_toxic = np.array([bool(label) for label in sample["label"].to_pylist()], bool)
    if has_spans:
        tags = _tags_from_spans(sample)
    else:
        tags = _find_cue_words(features, word_ids, bounds, is_toxic)[
            word_ids
        ] & np.repeat(is_toxic, np.diff(bounds))

    feature_vocab = np.setdiff1d(features[np.unique(word_ids[tags])], np.uint64(0))
    indices = np.column_stack(
        [
            find_sorted_indices(feature_vocab, column).astype(np.int32)
            for column in features.T
        ]
    )
    crf = fit_crf(indices, word_ids, tags, bounds)
    scores = crf.scores(indices)
    summaries = [np.zeros((0, len(_UNTRAINED_CALIBRATION)))]
    for batch in batch_bounds(bounds):
        marginals = ForwardBackward(
            scores[word_ids[batch[0] : batch[-1]]], crf.coupling, batch - batch[0]
        ).marginals
        summaries.append(_summarize_marginals(marginals, batch))
    return ToxicityTagger(
        feature_vocab, crf, _calibrate(np.concatenate(summaries), is_toxic)
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per distinct word (word hash, then stem hashes) and the row index of each token."""
    hashes, first_idx, word_ids = np.unique(
        words.hashes, return_index=True, return_inverse=True
    )
    return (
        np.column_stack(
            [hashes, *(words.stem_hashes(first_idx, length) for length in STEM_LENGTHS)]
        ),
        word_ids,
    )


def _extract_features_batched(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``_extract_features`` in batches to limit memory use, and also return each text's token boundaries."""
    vocab: dict[int, int] = {}
    tables, word_ids, counts = [], [], []
    for batch in chain(
        [[]], (batch for _, batch in iter_text_slices(texts, _TRAINING_SLICE_BYTES))
    ):
        words = Words(batch, is_letter_or_digit)
        vocab_size = len(vocab)
        table, local_ids = _extract_features(words)
        global_ids = np.array(
            [vocab.setdefault(word, len(vocab)) for word in table[:, 0].tolist()],
            np.int32,
        )
        tables.append(table[global_ids >= vocab_size])
        word_ids.append(global_ids[local_ids])
        counts.append(words.counts)
    return (
        np.concatenate(tables),
        np.concatenate(word_ids),
        sizes_to_offsets(np.concatenate(counts)),
    )


def _tags_from_spans(sample: pa.Table) -> np.ndarray:
    """Return a mask of the tokens that overlap a labelled span in their text."""
    tags = [np.zeros(0, bool)]
    for text, spans in zip(sample["text"].to_pylist(), sample["label"].to_pylist()):
        words = Words([text], is_letter_or_digit)
        starts, ends = words.offsets(np.arange(len(words.hashes)))
        tags.append(np.zeros(len(starts), bool))
        for span in spans:
            tags[-1] |= (starts < span["end"]) & (ends > span["start"])
    return np.concatenate(tags)


def _find_cue_words(
    features: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the distinct words that match a cue.

    Cues are selected greedily while they increase coverage of the toxic documents. This excludes harmless
    words that merely co-occur with a toxic word, e.g. in duplicates of a single toxic document.
    """
    is_cue = np.zeros(len(features), bool)
    distinct = [np.unique(doc_words) for doc_words in np.split(word_ids, bounds[1:-1])]
    docs = np.repeat(np.arange(len(distinct), dtype=np.int32), [*map(len, distinct)])
    words = np.concatenate(distinct)
    remaining = MAX_EXPLAINING_WORDS * is_toxic.astype(np.int64)

    def compute_gain(indices: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.bincount(
                docs[indices[~is_cue[words[indices]]]], minlength=len(remaining)
            ),
            remaining,
        )

    candidates = _find_significant_features(features, docs, words, is_toxic)
    queue = sorted(
        (-compute_gain(indices).sum(), -len(indices), i)
        for i, indices in enumerate(candidates)
    )
    while queue:
        neg_cached_gain, neg_size, i = heapq.heappop(queue)
        gains = compute_gain(candidates[i])
        if gains.sum() == -neg_cached_gain:
            remaining -= gains
            is_cue[words[candidates[i]]] = True
        elif gains.any():
            heapq.heappush(queue, (-gains.sum(), neg_size, i))
    return is_cue


def _find_significant_features(
    features: np.ndarray,
    doc_ids: np.ndarray,
    word_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> list[np.ndarray]:
    """Return the occurrences in toxic documents of each feature significantly associated with toxicity.

    An occurrence is an index into ``doc_ids`` and ``word_ids``, which list the distinct (document, word) pairs.
    """
    toxic_indices = np.flatnonzero(is_toxic[doc_ids])
    if len(toxic_indices) in (0, len(doc_ids)):
        return []
    doc_freqs = np.bincount(word_ids, minlength=len(features))
    prior = len(toxic_indices) / len(doc_ids)
    encoded_columns = [
        np.unique(column, return_inverse=True)[1].astype(np.int32)
        for column in features.T
    ]
    frequencies = np.sort(
        np.concatenate([np.bincount(codes, doc_freqs) for codes in encoded_columns])
    )
    candidates = []
    for column, codes in zip(features.T, encoded_columns):
        indices, totals = toxic_indices[
            column[word_ids[toxic_indices]] != 0
        ], np.bincount(codes, doc_freqs)
        toxic_codes = codes[word_ids[indices]]
        rate = np.clip(
            np.bincount(toxic_codes, minlength=len(totals)) / totals, 1e-9, 1 - 1e-9
        )
        # Chernoff bound on the p-value of the toxic rate, corrected for the number of features at least as frequent.
        neg_log_p = totals * (
            rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior))
        )
        n_comparisons = len(frequencies) - np.searchsorted(frequencies, totals)
        significant = np.flatnonzero(
            (rate >= max(CUE_PRECISION, prior)) & (neg_log_p > np.log(n_comparisons))
        )
        occurrence_groups = (indices[toxic_codes == code] for code in significant)
        candidates.append(
            [
                group
                for group in occurrence_groups
                if doc_ids[group[0]] != doc_ids[group[-1]]
            ]
        )
    whole_words, *stems = candidates
    return [
        *whole_words,
        *chain.from_iterable(map(_drop_redundant_stems, stems, [*stems[1:], []])),
    ]


def _drop_redundant_stems(
    stems: list[np.ndarray], longer: list[np.ndarray]
) -> list[np.ndarray]:
    """Drop stems that are mostly covered by a ``longer`` stem. Each stem is an array of occurrence indices."""
    # A longer stem's occurrences all belong to the same shorter stem, so its first occurrence identifies that stem.
    sizes = {indices[0]: len(indices) for indices in longer}
    return [
        indices
        for indices in stems
        if max(sizes.get(i, 0) for i in indices) < STEM_COVERAGE * len(indices)
    ]


def _summarize_marginals(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and log1p of the expected toxic tokens, in total and per 100 tokens."""
    counts = np.diff(bounds)
    expected = np.bincount(
        np.repeat(np.arange(len(counts)), counts),
        marginals * (marginals > NOISE_RATE),
        len(counts),
    )
    return np.column_stack(
        [
            np.ones(len(counts)),
            np.log1p(expected),
            np.log1p(100 * expected / np.maximum(counts, 1)),
        ]
    )


def _calibrate(
    summaries: np.ndarray, is_toxic: np.ndarray, steps: int = 500, ridge: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression, constrained so toxic tokens never lower a score and texts with none score low."""
    prior = np.array(_UNTRAINED_CALIBRATION)
    weights = prior.copy()
    optimizer = Adam(weights, rate=0.1)
    for _ in range(steps):
        optimizer.step(
            (_sigmoid(summaries @ weights) - is_toxic) @ summaries
            + ridge * (weights - prior)
        )
        weights[0] = min(weights[0], np.log(MAX_BASE_SCORE / (1 - MAX_BASE_SCORE)))
        weights[1:] = np.maximum(weights[1:], 0)
    return weights


def _extract_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    toxic_tokens = np.flatnonzero(marginals > 0.5)
    # Adding the text index prevents a run from crossing a text boundary.
    run_starts = np.flatnonzero(
        np.diff(toxic_tokens + words.text_of[toxic_tokens], prepend=-2) > 1
    )
    lengths = np.diff(run_starts, append=len(toxic_tokens))
    first_tokens = toxic_tokens[run_starts]
    offsets = (
        words.offsets(first_tokens)[0],
        words.offsets(first_tokens + lengths - 1)[1],
    )
    means = np.add.reduceat(marginals[toxic_tokens], run_starts) / lengths
    spans = pa.StructArray.from_arrays(
        [*offsets, means], ["start", "end", "probability"]
    )
    return to_list_array(spans, np.searchsorted(first_tokens, words.bounds))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
