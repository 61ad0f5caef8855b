"""Counting and making the tokens of a byte-level BPE, with the same result as the ``tokenizers`` library.

A text is first cut into pre-tokens, such as a word with the space before it, and merges never cross their borders.
When a vocabulary is loaded, each of its strings is encoded alone to prove whether it comes out as that one token.
Pre-tokens among the proven strings are then taken directly, and only the rest are merged, each distinct one once.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starboard.llm.arrays import sizes_to_offsets, iter_text_slices
from starboard.llm.documents import apply_text_udf

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 2**22
MERGE_CACHE_SIZE = 2**18

# Endings that form a pre-token together with an apostrophe before them.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, with what was proven about it. Ids are stored as little-endian 32-bit numbers.

    ``spellings`` has the bytes of every token, in the order of their ids.
    """

    definition: str
    size: int
    special_strings: tuple[str, ...]
    spellings: pa.Array
    whole_tokens: pa.Array
    whole_token_ids: pa.Array
    character_classes: np.ndarray


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    _check_supported(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    symbols = _byte_symbols()
    specials = {
        token.content: number
        for number, token in tokenizer.get_added_tokens_decoder().items()
    }
    as_bytes = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
    entries = tokenizer.get_vocab(with_added_tokens=False)
    spellings = {
        number: entry.translate(as_bytes).encode("latin-1")
        for entry, number in entries.items()
    }
    spellings |= {number: special.encode() for special, number in specials.items()}
    whole = {
        spellings[number]: number
        for entry, number in (entries | specials).items()
        if entry in specials
        or [token.id for token in tokenizer.model.tokenize(entry)] == [number]
    }
    return Vocabulary(
        definition,
        tokenizer.get_vocab_size(),
        tuple(sorted(specials, key=len, reverse=True)),
        pa.array(
            [
                spellings.get(number, b"")
                for number in range(tokenizer.get_vocab_size())
            ],
            pa.large_binary(),
        ),
        pa.array(list(whole), pa.large_binary()),
        pa.array(
            [struct.pack("<I", number) for number in whole.values()], pa.large_binary()
        ),
        _character_classes(tokenizer),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, and ``n_whole_tokens`` for those of them that needed no merging. Null and empty texts have 0.

    Nothing is added at either end or cut off, and a special string inside a text is one token.
    """

    def counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for column in columns:
            for _, texts in iter_text_slices(column, ENCODE_BATCH_BYTES):
                yield pa.StructArray.from_arrays(
                    encoder.count(texts), ["n_tokens", "n_whole_tokens"]
                )

    return apply_text_udf(docs, counts, "n_tokens long, n_whole_tokens long")


class Encoder:
    """Encodes many texts at a time within a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, vocabulary.special_strings)) or '(?!)'})"
        )
        model = Tokenizer.from_str(vocabulary.definition).model
        symbols = _byte_symbols()

        @lru_cache(MERGE_CACHE_SIZE)
        def merge(pretoken: bytes) -> bytes:
            ids = [
                token.id
                for token in model.tokenize(
                    pretoken.decode("latin-1").translate(symbols)
                )
            ]
            return struct.pack(f"<{len(ids)}I", *ids)

        self._merge = merge

    def count(self, texts: Sequence[str]) -> list[np.ndarray]:
        """For each text, the number of its tokens and of its whole tokens."""
        pretokens, bounds = self._pretokens(texts)
        ids, is_whole = self._ids_of(pretokens.dictionary)
        kinds = pretokens.indices.to_numpy()
        return [
            np.diff(sizes_to_offsets(each[kinds])[bounds])
            for each in (_token_counts(ids), is_whole)
        ]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of each text's."""
        pretokens, bounds = self._pretokens(texts)
        ids = self._ids_of(pretokens.dictionary)[0].take(pretokens.indices)
        bounds = sizes_to_offsets(_token_counts(ids))[bounds]
        return (
            np.frombuffer(ids.buffers()[2] or b"", TOKEN_ID_DTYPE, bounds[-1]),
            bounds,
        )

    def _ids_of(self, pretokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
        whole = self._vocabulary.whole_token_ids.take(
            pc.index_in(pretokens, self._vocabulary.whole_tokens)
        )
        needs_merging = whole.is_null()
        merged = pa.array(
            list(map(self._merge, pretokens.filter(needs_merging).to_numpy(False))),
            pa.large_binary(),
        )
        return pc.replace_with_mask(
            whole, needs_merging, merged
        ), ~needs_merging.to_numpy(False)

    def _pretokens(self, texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pre-tokens of all texts, with each special string as one, and the bounds of each text's."""
        cut_texts = [self._specials.split(text) for text in texts]
        lengths = [len(segment) for segments in cut_texts for segment in segments]
        is_special = np.array(
            [place % 2 for segments in cut_texts for place in range(len(segments))],
            bool,
        )
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_border = np.zeros(len(codes) + 1, bool)
        is_border[sizes_to_offsets(lengths)] = True
        is_start = _pretoken_starts(
            codes, self._vocabulary.character_classes[codes], is_border
        )
        starts = np.flatnonzero(
            is_border | np.append(is_start & ~np.repeat(is_special, lengths), True)
        )

        data = joined.encode() + b"\0"
        offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[starts]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return pretokens.dictionary_encode(), np.searchsorted(
            starts, sizes_to_offsets([len(text) for text in texts])
        )


class Decoder:
    """Turns ids back into text within a task. ``markers`` are further tokens, numbered after the vocabulary."""

    def __init__(self, vocabulary: Vocabulary, markers: Sequence[str] = ()):
        self._spellings = pa.concat_arrays(
            [vocabulary.spellings, pa.array(markers, pa.large_binary())]
        )

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that start and end between two characters."""
        spelled = self._spellings.take(ids)
        return str(spelled.buffers()[2][: spelled.total_values_length], "utf-8")


def _pretoken_starts(
    codes: np.ndarray, classes: np.ndarray, is_border: np.ndarray
) -> np.ndarray:
    """The byte-level splitting pattern as array operations. No rule looks across a border.

    A pre-token is a run of one class of characters, which takes in a space before it. The last character of white
    space is cut off if anything follows, and a contraction ends after its letters.
    """
    is_space = classes == _SPACE
    is_start = is_border.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (codes[:-1] != ord(" "))
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_border[1:-1]
    apostrophes = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
    for ending in _CONTRACTIONS:
        found = apostrophes
        for step, letter in enumerate(ending, 1):
            found = found[~is_border[found + step]]
            found = found[codes[found + step] == ord(letter)]
        is_start[found + 1] = False
        is_start[found + len(ending) + 1] = True
    return is_start[:-1]


def _token_counts(ids: pa.Array) -> np.ndarray:
    return pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if visible, else the next from U+0100 on."""
    spare = map(chr, range(256, 512))
    return [
        own if own.isprintable() and own != " " else next(spare)
        for own in map(chr, range(256))
    ]


def _character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """The class of every code point, found by asking the library, whose version of Unicode may not be Python's."""
    cut = tokenizer.pre_tokenizer.pre_tokenize_str

    def class_of(character: str) -> int:
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        return next(
            (
                kind
                for kind, sample in samples.items()
                if len(cut(sample + character)) == 1
            ),
            _SPACE,
        )

    classes = np.full(0x110000, _OTHER, np.uint8)
    classes[:128] = [class_of(chr(code)) for code in range(128)]
    for first, end in pairwise(
        [128, *range(len(_SURROGATES), len(classes) + 1, len(_SURROGATES))]
    ):
        for _, (start, stop) in (
            cut("".join(map(chr, range(first, end))))
            if first not in _SURROGATES
            else ()
        ):
            classes[first + start : first + stop] = class_of(chr(first + start))
    return classes


def _check_supported(spec: dict) -> None:
    cutter = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    is_byte_level = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
    extras = [
        spec.get("normalizer"),
        cutter.get("add_prefix_space"),
        model.get("dropout"),
    ]
    extras += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if not is_byte_level or any(extras):
        raise ValueError(
            "only a plain byte-level BPE is supported: no normalizer, prefix space, dropout or stripping"
        )
