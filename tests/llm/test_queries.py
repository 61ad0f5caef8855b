"""Tests for the built-in corpus queries and the pipeline on sample data, synthetic cases and empty tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from starboard.llm import queries
from starboard.llm.chat import (
    digest_conversations,
    format_conversations,
    read_conversations,
)
from starboard.llm.tokens import load_vocabulary
from starboard.storage.scratch import materialize
from tests.llm.support import (
    keeps_clashing_columns,
    library_ids,
    random_text,
    collect_records,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, data_dir, **tables) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        with_clashing_columns(
            make_df(spark, tables.get(name, []), schema)
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        collect_rows(
            queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.balanced_shards,
        queries.quality_verdicts,
        queries.token_counts,
        queries.pseudo_likelihoods,
        queries.benchmark_overlaps,
        queries.near_duplicate_classes,
        queries.toxicity_scores,
        queries.packed_sequences,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_result(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert result.columns[0] == "doc_id" and collect_rows(result) == []


def test_empty_conversation_table_produces_no_trees(spark):
    turns = make_df(spark, [], "conv_id long, turn int, role string, text string")
    trees = format_conversations(turns, load_vocabulary())
    assert (
        collect_rows(digest_conversations(read_conversations(trees, load_vocabulary())))
        == []
    )


def test_sample_token_counts_match_tokenizer_library(spark, sample_dir, sample_texts):
    counts = dict(
        collect_rows(
            queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens")
        )
    )
    assert counts == {
        doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()
    }


def test_sample_shard_sizes_are_balanced(spark, sample_dir, sample_texts):
    manifest = collect_records(queries.balanced_shards(spark, sample_dir))
    shard_sizes = Counter()
    for row in manifest:
        content = sample_texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        shard_sizes[row["shard"]] += row["size"]
    assert len(manifest) == len(sample_texts) and sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) < 50


def test_toxicity_f1_on_held_out_sample_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    predicted, toxic = np.array(collect_rows(scored.select("predicted", "toxic"))).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.85


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The toxic words are synthetic.
    rng = random.Random(1)
    texts = {doc_id: random_text(rng, 60) for doc_id in range(60)} | {
        60: None,
        61: "",
        None: "no id",
        62: random_text(rng, 30_000),
    }
    toxic = {
        doc_id: f"blarg {random_text(rng, 30)} blargs {random_text(rng, 30)} blarged"
        for doc_id in range(100, 110)
    }
    benchmark_text = random_text(rng, 20)
    removals_by_stage = {
        "toxicity": toxic,
        "line_dedup": {200: f"{texts[0]}!\n{texts[1]}"},
        "ngram_jaccard_join": {300: texts[2].replace(" ", "\n", 30)},
        "decontamination": {400: f"{random_text(rng, 40)} {benchmark_text}"},
    }
    rows = [
        *texts.items(),
        *(row for cases in removals_by_stage.values() for row in cases.items()),
    ]
    rows = [
        (doc_id, text, text and len(text) or 0)
        for doc_id, text in (*rows, (3, texts[3]), (63, f"own\n{texts[4]}"))
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in (*range(60), *range(100, 108))
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs = original = queries.read_table(spark, data_dir, "documents")
    expected_ids = {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        expected_ids -= removals_by_stage[name].keys()
        assert (
            docs.schema == original.schema
            and {row[0] for row in collect_rows(docs)} == expected_ids
        )
    retained_rows = collect_records(docs)
    assert len(retained_rows) == len(expected_ids) and keeps_clashing_columns(
        retained_rows
    )
    assert [
        (row["text"], row["n_chars"]) for row in retained_rows if row["doc_id"] == 63
    ] == [("own", 3)]

    packed = (
        corpus_pipeline.pack_documents(spark, docs, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(collect_rows(packed)) == {
        row["doc_id"]: len(library_ids(row["text"])) + 1 for row in retained_rows
    }
