"""Tests that the whole-token fast path matches the tokenizer library."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starboard.llm.tokens import Encoder, count_tokens, load_vocabulary
from tests.llm.support import (
    make_corpus,
    keeps_clashing_columns,
    library_ids,
    random_text,
    collect_records,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'''   \n\n\t\rstmdSrevl1²!.é中😀́\xa0\x85\x1c 　\x00​",
    *(
        "re",
        "ve",
        "ll",
        " the",
        "<|endoftext|>",
        "<|endoftext",
        "\U00011f04",
        "\U0010ffff",
    ),
]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, bounds = encoder.encode(texts)
    return [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]


def test_ids_and_counts_match_tokenizer_library_on_edge_cases():
    rng = random.Random(1)
    encoder = Encoder(load_vocabulary())
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    texts += [
        f"a{chr(code)}1{chr(code)} "
        for code in range(0, 0x32000, 17)
        if not 0xD800 <= code < 0xE000
    ]
    expected = list(map(library_ids, texts))
    assert encode_to_lists(encoder, texts) == expected
    assert encoder.count(texts)[0].tolist() == list(map(len, expected))
    assert encode_to_lists(encoder, [""]) == [[]]


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges(tmp_path):
    spec = json.loads(load_vocabulary().definition)
    spec["added_tokens"] = []
    spec["model"]["vocab"] = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    spec["model"]["merges"] = [["a", "b"], ["b", "c"], ["a", "bc"]]
    (tmp_path / "small.json").write_text(json.dumps(spec))
    vocabulary = load_vocabulary(str(tmp_path / "small.json"))
    assert sorted(vocabulary.whole_tokens.to_pylist()) == [
        b"a",
        b"ab",
        b"b",
        b"bc",
        b"c",
    ]
    assert (
        encode_to_lists(Encoder(vocabulary), ["abc"])
        == [Tokenizer.from_str(json.dumps(spec)).encode("abc").ids]
        == [[3, 2]]
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "the cat xqzt",
        "the cat xqzt",
        random_text(random.Random(2), 100_000),
        "z" * 100_000,
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [(None, text) for text in texts])
    ).selectExpr("*", "'old' AS n_tokens")
    token_counts = collect_records(count_tokens(docs, load_vocabulary()))
    assert [row["n_tokens"] for row in token_counts] == [
        len(library_ids(text)) for text in texts
    ]
    assert [row["n_whole_tokens"] for row in token_counts[:3]] == [0, 0, 2]
    assert keeps_clashing_columns(token_counts)
