"""A common interface for ``tokenizers`` and ``sentencepiece`` tokenizers."""

import json
import os
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from loamline.llm import arrays

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in map(chr, range(128, 0x3001))
    if space.isspace()
]

_MAX_CACHED_CHARS = 5_000_000


@dataclass(frozen=True)
class Encoding:
    """A text's token ``ids`` and character ``offsets``, with one (start, end) row per token.

    ``opens_unit`` flags the tokens that start a unit, meaning that the tokenizer cannot merge them
    with any preceding text.
    """

    ids: list[int]
    offsets: np.ndarray
    opens_unit: np.ndarray


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file. Its units are the pre-tokenizer's splits."""

    def __init__(self, model: bytes) -> None:
        # Avoid oversubscription: Spark has already assigned the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_plain_byte_level(json.loads(model))
        self._known: dict[str, int] = {}
        self._n_known_characters = 0

    def count(self, texts: pa.Array) -> list[int]:
        """Count the tokens in each text, caching per-word counts when it is safe to do so."""
        if not self._is_wordwise:
            return self._count_each(texts.to_pylist())
        if self._n_known_characters > _MAX_CACHED_CHARS:
            self._known, self._n_known_characters = {}, 0
        words, bounds = _split_before_spaces(texts)
        unique_words = arrays.as_numpy(words.dictionary)
        uncached_words = [word for word in unique_words if word not in self._known]
        self._known.update(zip(uncached_words, self._count_each(uncached_words)))
        self._n_known_characters += sum(map(len, uncached_words))
        counts = np.fromiter(map(self._known.__getitem__, unique_words), np.int64)
        return arrays.segment_sums(
            counts[arrays.as_numpy(words.indices)], bounds
        ).tolist()

    def encode(self, text: str) -> Encoding:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        is_unit_start = np.diff(np.array(encoded.word_ids, np.int64), prepend=-1) != 0
        return Encoding(encoded.ids, _offsets_to_array(encoded.offsets), is_unit_start)

    def _count_each(self, texts: list[str]) -> list[int]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (texts[start : start + 64] for start in range(0, len(texts), 64))
        return [len(encoded) for batch in batches for encoded in encode(batch)]


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model.

    A unit starts between two characters that are not adjacent in any vocabulary piece.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        self._joinable = {pair for piece in pieces for pair in pairwise(piece)}

    def count(self, texts: pa.Array) -> list[int]:
        """Count the tokens in each text."""
        return [
            len(ids) for ids in self._processor.encode(texts.to_pylist(), num_threads=1)
        ]

    def encode(self, text: str) -> Encoding:
        encoded = self._processor.encode(text, return_type="offset_mapping")
        adjacent_pieces = pairwise(["", *encoded["pieces"]])
        is_unit_start = [
            (left[-1:], right[0]) not in self._joinable
            for left, right in adjacent_pieces
        ]
        return Encoding(
            encoded["ids"],
            _offsets_to_array(encoded["offsets"]),
            np.array(is_unit_start, bool),
        )


Encoder = JsonEncoder | SentencePieceEncoder

ENCODERS_BY_SUFFIX = {".json": JsonEncoder, ".model": SentencePieceEncoder}


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the standard byte-level regex is the only step that looks across words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded pieces, and return them with each text's offsets.

    Splits before spaces that do not follow other whitespace, where the byte-level regex always
    starts a new match.
    """
    content, text_bounds = arrays.to_ragged(texts)
    splits = np.flatnonzero((content[2:] == 0x20) & (content[1:-1] > 0x20)) + 2
    suffixes = content[splits - 2].astype(np.int32) << 8 | content[splits - 1]
    splits = arrays.distinct(
        np.append(splits[~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)], text_bounds)
    )
    pieces = arrays.as_binary_array(content, splits).view(pa.string())
    return pieces.dictionary_encode(), np.searchsorted(splits, text_bounds)


def _offsets_to_array(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64).reshape(-1, 2)
