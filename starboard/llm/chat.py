"""Format conversations as prefix trees, so that shared turns are stored and trained on once.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. The two markers are
special tokens whose IDs follow the vocabulary. Text is escaped to prevent marker injection: wherever ``<`` and ``|``
are separated by zero or more backslashes, one more backslash is inserted. Roles are percent-encoded.

Conversations that share a first turn are sorted by their turns. This puts common prefixes together in depth-first
order and lets a very frequent prefix span partitions. Each conversation then adds to the current tree only the turns
after its common prefix with the previous one. Hashes identify the conversations to sort in advance. All others become
single-branch trees in their current partition, so their text is shuffled only once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, takewhile
from operator import itemgetter
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starboard.llm.arrays import Batches, find_equal_runs, iter_text_slices
from starboard.llm.documents import text_or_empty
from starboard.llm.tokens import ENCODE_BATCH_BYTES, Decoder, Encoder, Vocabulary
from starboard.operators.grouping import union_all
from starboard.operators.lookup import lookup
from starboard.operators.ordering import SlicedWindow
from starboard.session import get_shuffle_partitions
from starboard.storage.scratch import materialize, self_cleaning

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
ROWS_PER_BATCH = 128

_INTERVAL_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_NODE_TYPE = pa.struct(
    [
        *_INTERVAL_TYPE,
        ("parent", pa.int32()),
        ("weight", pa.int32()),
        ("ancestors", pa.list_(_INTERVAL_TYPE)),
    ]
)
_PART_FIELDS = {"conv_id": pa.int64(), "part": pa.int64(), "n_parts": pa.int64()}
TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(pa.struct({**_PART_FIELDS, "node": pa.int32()})),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    {
        **_PART_FIELDS,
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class TreeLimits:
    """Thresholds for starting a new tree. No data is ever dropped.

    A conversation longer than ``max_tokens`` gets its own tree. One with more than ``max_turns`` turns, too long for
    any model's context, is split into *parts* that are formatted as separate conversations.
    """

    max_tokens: int = 8192
    max_conversations: int = 256
    max_turns: int = 4096


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, limits: TreeLimits = TreeLimits()
) -> DataFrame:
    """Build prefix trees from ``conv_id``, ``turn``, ``role`` and ``text`` rows, returning one row per tree.

    ``token_ids`` holds each node (a turn) once, in depth-first order. ``position_ids`` count from the start of the
    conversation, and ``loss_mask`` covers the assistant's text. A token attends to earlier tokens in its own node
    and to the node's ``ancestors``, given as half-open intervals. A node's ``weight`` is the number of
    conversations that pass through it, and ``conversations`` records the last node of each conversation.

    Null roles and texts are treated as empty. Turns are ordered by number (nulls last), then by role and text.
    Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation.
    """
    rows = _escape_turns(turns)
    to_sort = _conversations_to_sort(rows, limits.max_turns)
    n_to_sort, max_parts = to_sort.agg(F.count("*"), F.max("n_parts")).first()
    parts = _collect_turns_by_part(
        rows,
        to_sort.filter("n_parts > 1") if n_to_sort and max_parts > 1 else None,
        limits.max_turns,
    )
    if n_to_sort:
        # Both sides have one row per part, so these joins have no hot key and preserve the aggregation's partitioning.
        parts_to_sort = to_sort.selectExpr(
            "conversation", "explode(sequence(0, n_parts - 1)) AS part", "n_parts"
        )
        unmatched, matched = (
            parts.join(parts_to_sort.select(_part_key()), "key", how)
            for how in ("left_anti", "left_semi")
        )
        parts = unmatched.union(
            matched.orderBy(F.expr("transform(turns, turn -> xxhash64(turn))"), "key")
        )
    build_trees = partial(_build_trees, vocabulary, limits)
    return parts.select("key.*", "turns").mapInArrow(
        build_trees, from_arrow_schema(TREE_SCHEMA)
    )


def read_conversations(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the context of each conversation's last token into ``formatted``, ``turns`` and ``loss_text``."""
    return trees.mapInArrow(
        partial(_decode_trees, vocabulary), from_arrow_schema(CONVERSATION_SCHEMA)
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of ``read_conversations`` output, to audit an export against its source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Single-part conversations are
    hashed before the shuffle. Only the text of multi-part conversations is shuffled, then hashed incrementally.
    """
    transcript_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    parts = conversations.withColumn("transcript", F.expr(transcript_expr)).selectExpr(
        *_PART_FIELDS,
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "length(formatted) AS formatted_chars",
        "if(n_parts = 1, sha2(transcript, 256), NULL) AS turns_sha256",
        "if(n_parts = 1, sha2(loss_text, 256), NULL) AS loss_sha256",
        "if(n_parts > 1, struct(transcript, loss_text), NULL) AS texts",
    )
    sorted_parts = parts.repartition(
        get_shuffle_partitions(parts.sparkSession), "conv_id"
    ).sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        lambda batches: _to_record_batches(_compute_digests(batches), DIGEST_SCHEMA),
        from_arrow_schema(DIGEST_SCHEMA),
    )


def _escape_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conversation``, sort key ``place`` and escaped ``content`` as null-safe structs."""
    return turns.select(
        F.struct("conv_id").cast("struct<conv_id: long>").alias("conversation"),
        F.struct(F.isnull("turn").alias("lacks_number"), "turn").alias("place"),
        F.struct(
            F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
            F.regexp_replace(text_or_empty(), r"<(\\*+)\|", r"<\\$1|").alias("text"),
        ).alias("content"),
    )


@self_cleaning
def _conversations_to_sort(rows: DataFrame, max_turns: int) -> DataFrame:
    """Return each ``conversation`` that may share its first turn or needs multiple parts, with its ``n_parts``."""
    hashed = materialize(rows.withColumn("content", F.xxhash64("content")))
    conversation_stats = materialize(
        hashed.groupBy("conversation").agg(
            F.min("place").alias("place"),
            F.ceil(F.count("*") / max_turns).alias("n_parts"),
        )
    )
    first_turns = materialize(
        lookup(hashed, conversation_stats, ["conversation", "place"], "inner")
    )
    shared_first_turns = first_turns.groupBy("content").count().filter("count > 1")
    return (
        lookup(first_turns, shared_first_turns, ["content"])
        .filter("count IS NOT NULL OR n_parts > 1")
        .select("conversation", "n_parts")
        .distinct()
    )


def _collect_turns_by_part(
    rows: DataFrame, oversized: DataFrame | None, max_turns: int
) -> DataFrame:
    """Return each part's ``key`` and sorted ``turns``. Only ``oversized`` conversations have multiple parts."""
    rows_with_part = rows.selectExpr("*", "0L AS part", "1L AS n_parts")
    if oversized is not None:
        oversized_rows = lookup(rows, oversized, ["conversation"], "inner")
        numbered = (
            SlicedWindow.over(oversized_rows, ["conversation"], ["place", "content"])
            .row_number("part")
            .rows
        )
        numbered = numbered.withColumn("part", F.expr(f"(part - 1) div {max_turns}"))
        rows_with_part = union_all(
            [lookup(rows_with_part, oversized, ["conversation"], "left_anti"), numbered]
        )
    return rows_with_part.groupBy(_part_key()).agg(
        F.expr("sort_array(collect_list(struct(place, content))).content AS turns")
    )


def _part_key() -> Column:
    return F.struct("conversation.conv_id", "part", "n_parts").alias("key")


@dataclass(frozen=True)
class _Turn:
    content: tuple[str, str]
    token_ids: np.ndarray
    loss_mask: np.ndarray


class _Tree:
    """A prefix tree built in depth-first order. ``path`` holds the nodes of the most recently added conversation."""

    def __init__(self) -> None:
        self.turns: list[_Turn] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[int] = []
        self.n_tokens = 0

    def n_shared(self, turns: Sequence[_Turn]) -> int:
        matches = (
            self.turns[node].content == turn.content
            for node, turn in zip(self.path, turns)
        )
        return sum(takewhile(bool, matches))

    def has_room_for(self, turns: Sequence[_Turn], limits: TreeLimits) -> bool:
        n_shared = self.n_shared(turns)
        n_new_tokens = sum(len(turn.token_ids) for turn in turns[n_shared:])
        fits = n_new_tokens == 0 or self.n_tokens + n_new_tokens <= limits.max_tokens
        return (
            n_shared > 0 and fits and len(self.conversations) < limits.max_conversations
        )

    def add(self, part: dict, turns: Sequence[_Turn]) -> None:
        del self.path[self.n_shared(turns) :]
        for turn in turns[len(self.path) :]:
            parent = self.path[-1] if self.path else None
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.token_ids)
            ancestors = (
                [] if parent is None else _attention_intervals(self.nodes[parent])
            )
            self.path.append(len(self.nodes))
            self.turns.append(turn)
            self.nodes.append(
                dict(
                    start=start,
                    end=self.n_tokens,
                    parent=parent,
                    weight=0,
                    ancestors=ancestors,
                )
            )
        for node in self.path:
            self.nodes[node]["weight"] += 1
        self.conversations.append({**part, "node": self.path[-1]})

    def as_row(self) -> dict:
        offsets = [
            sum(span["end"] - span["start"] for span in node["ancestors"])
            for node in self.nodes
        ]
        positions = [
            np.arange(offset, offset + len(turn.token_ids))
            for offset, turn in zip(offsets, self.turns)
        ]
        return {
            "token_ids": np.concatenate([turn.token_ids for turn in self.turns]),
            "position_ids": np.concatenate(positions, dtype=np.int32),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _build_trees(
    vocabulary: Vocabulary, limits: TreeLimits, batches: Batches
) -> Batches:
    def iter_trees() -> Iterator[dict]:
        tree = _Tree()
        for part, turns in _tokenize_conversations(vocabulary, batches):
            if tree.nodes and not tree.has_room_for(turns, limits):
                yield tree.as_row()
                tree = _Tree()
            tree.add(part, turns)
        if tree.nodes:
            yield tree.as_row()

    return _to_record_batches(iter_trees(), TREE_SCHEMA)


def _tokenize_conversations(
    vocabulary: Vocabulary, batches: Batches
) -> Iterator[tuple[dict, list[_Turn]]]:
    """Tokenize each turn's header and text separately, so that the loss mask aligns with token boundaries."""
    encoder = Encoder(vocabulary)
    suffix_ids = np.append(vocabulary.size + 1, encoder.encode(["\n"])[0])

    def encode_strings(
        strings: pa.Array, suffix: str
    ) -> Iterator[tuple[str, np.ndarray]]:
        for _, chunk in iter_text_slices(strings, ENCODE_BATCH_BYTES):
            ids, bounds = encoder.encode([string + suffix for string in chunk])
            yield from zip(chunk, np.split(ids, bounds[1:-1]))

    def render_turn(
        header: tuple[str, np.ndarray], body: tuple[str, np.ndarray]
    ) -> _Turn:
        (role, role_ids), (text, text_ids) = header, body
        token_ids = np.concatenate(
            [[vocabulary.size], role_ids, text_ids, suffix_ids]
        ).astype(np.int32)
        loss_mask = np.repeat(
            [False, role == TRAINED_ROLE, False],
            [1 + len(role_ids), len(text_ids), len(suffix_ids)],
        )
        return _Turn((role, text), token_ids, loss_mask)

    for batch in batches:
        flat_turns = batch["turns"].flatten()
        turns = map(
            render_turn,
            encode_strings(flat_turns.field("role"), "\n"),
            encode_strings(flat_turns.field("text"), ""),
        )
        for part, n_turns in zip(
            batch.select(list(_PART_FIELDS)).to_pylist(),
            batch["turns"].value_lengths().to_pylist(),
        ):
            yield part, list(islice(turns, n_turns))


def _decode_trees(vocabulary: Vocabulary, batches: Batches) -> Batches:
    decode = Decoder(vocabulary, [TURN_START, TURN_END]).decode

    def decode_conversation(ids: np.ndarray, loss_mask: np.ndarray) -> dict:
        formatted = decode(ids)
        turns = (
            turn.removesuffix(f"{TURN_END}\n").split("\n", 1)
            for turn in formatted.split(TURN_START)[1:]
        )
        loss_texts = (
            decode(ids[span])
            for span in find_equal_runs(loss_mask)
            if loss_mask[span.start]
        )
        return {
            "formatted": formatted,
            "turns": [
                {"role": unquote_plus(role), "text": _unescape(text)}
                for role, text in turns
            ],
            "loss_text": "".join(map(_unescape, loss_texts)),
        }

    def iter_conversations() -> Iterator[dict]:
        for tree in (tree for batch in batches for tree in batch.to_struct_array()):
            ids, loss_mask = (
                tree[name].values.to_numpy(False) for name in ("token_ids", "loss_mask")
            )
            for conversation in tree["conversations"].as_py():
                spans = _attention_intervals(
                    tree["nodes"][conversation["node"]].as_py()
                )
                token_indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                yield conversation | decode_conversation(
                    ids[token_indices], loss_mask[token_indices]
                )

    return _to_record_batches(iter_conversations(), CONVERSATION_SCHEMA)


def _unescape(text: str) -> str:
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text)


def _compute_digests(batches: Batches) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (conv_id, n_parts), parts in groupby(rows, itemgetter("conv_id", "n_parts")):
        yield (
            next(parts)
            if n_parts == 1
            else {"conv_id": conv_id, **_digest_parts(parts)}
        )


def _digest_parts(parts: Iterator[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        transcript_hash.update(part["texts"]["transcript"].encode())
        loss_hash.update(part["texts"]["loss_text"].encode())
        counts = {name: count + part[name] for name, count in counts.items()}
    return {
        **counts,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _to_record_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
