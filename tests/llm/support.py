"""Synthetic corpora and brute-force reference implementations for testing the operators."""

from __future__ import annotations

import os
import random
from collections.abc import Hashable, Iterable, Mapping
from functools import cache
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

# Names that collide with the operators' internal columns, and one that needs quoting.
CLASHING_NAMES = (
    "row",
    "doc_key",
    "node",
    "line",
    "lines",
    "group",
    "size",
    "words",
    "item",
    "key",
    "a.b",
)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def keeps_clashing_columns(rows: list[dict]) -> bool:
    return all(row[name] == "extra" for row in rows for name in CLASHING_NAMES)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), count), random_words(rng, count)
    ):
        words[index] = word
    return " ".join(words)


def all_similar_pairs(
    sets: Mapping[Hashable, set], threshold: float
) -> dict[tuple, float]:
    similarities = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)}
    similarities = {
        (a, b): n / (len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in similarities.items()
        if n
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
