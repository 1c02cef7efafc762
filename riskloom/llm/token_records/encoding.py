"""Encode texts with the `tokenizers` library, caching token ids so that repeated words are tokenized only once.

A byte-level tokenizer never produces a token that crosses from non-whitespace into whitespace, or from
a letter into punctuation. Texts are split into segments at those boundaries, and each worker caches
the token ids per segment. Other tokenizer types receive the texts unsplit.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_SPACES, _PUNCTUATION = " \t\n\r", ".,;:!?"
_LATIN_WORD_PATTERN = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}

_REMEMBERED_STRETCHES = 1_300_000
_REMEMBERED_LENGTH = 32


class Encoder:
    """Tokenizer loaded from a JSON definition. It does not add special tokens, pad or truncate."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.id_type = np.dtype(
            "<u2" if max(tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._may_cut = _may_cut(json.loads(tokenizer_json))
        self._known = _SegmentIdCache(tokenizer, self.id_type.char, self._may_cut)

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return the token ids of each text, packed as `id_type`."""
        segments, text_offsets = (
            _split_segments(texts)
            if self._may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        segments = segments.dictionary_encode()
        ids_by_segment = pa.array(
            list(map(self._known.__getitem__, segments.dictionary.to_numpy(False))),
            pa.large_binary(),
        )
        _, offsets, ids = ids_by_segment.take(segments.indices).buffers()
        return [
            ids[start:end].to_pybytes()
            for start, end in pairwise(np.frombuffer(offsets, np.int64)[text_offsets])
        ]


class _SegmentIdCache(dict):
    """Lazily populated cache of packed token ids per segment, cleared when full to bound memory use."""

    def __init__(self, tokenizer: Tokenizer, type_code: str, is_byte_level: bool):
        super().__init__()
        self._tokenizer = tokenizer
        self._type_code = type_code
        self._model = tokenizer.model if is_byte_level else None

    def __missing__(self, segment: str) -> bytes:
        if self._model and _LATIN_WORD_PATTERN.fullmatch(segment):
            ids = [
                token.id
                for token in self._model.tokenize(
                    segment.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(segment, add_special_tokens=False).ids
        packed = array(self._type_code, ids).tobytes()
        if len(self) >= _REMEMBERED_STRETCHES:
            self.clear()
        if len(segment) <= _REMEMBERED_LENGTH:
            self[segment] = packed
        return packed


def _may_cut(config: Mapping) -> bool:
    """Return whether the tokenizer uses only standard byte-level splitting and no added token spans a segment boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_features = [
        config["normalizer"],
        config["model"].get("dropout"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_features += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    unsupported_features += (
        set(token["content"]) & set(_SPACES + _PUNCTUATION)
        or token["content"].isalpha()
        for token in added_tokens
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(unsupported_features)
    )


def _split_segments(texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts, and offsets holding each text's first segment index followed by the segment count."""
    _, offsets, buffer = pa.concat_arrays([texts.cast(pa.large_string())]).buffers()
    text_bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    content = np.frombuffer(buffer, np.uint8, text_bounds[-1])

    def in_byte_set(
        byte_set: bytes | tuple[int, ...], values: np.ndarray
    ) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_set)).take(values)

    candidate_positions = np.flatnonzero(content <= ord(max(_PUNCTUATION)))
    current, previous, second_previous = (
        content.take(candidate_positions - lag, mode="clip") for lag in range(3)
    )
    is_space_boundary = (
        in_byte_set(_SPACES.encode(), current)
        & (previous > ord(" "))
        & ~in_byte_set(_UNICODE_SPACE_BYTES, second_previous)
    )
    is_punctuation_boundary = in_byte_set(_PUNCTUATION.encode(), current) & in_byte_set(
        string.ascii_letters.encode(), previous
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[candidate_positions[is_space_boundary | is_punctuation_boundary]] = (
        is_boundary[text_bounds]
    ) = True
    segment_bounds = np.flatnonzero(is_boundary)
    return pa.LargeStringArray.from_buffers(
        len(segment_bounds) - 1, pa.py_buffer(segment_bounds), buffer
    ), np.searchsorted(segment_bounds, text_bounds)
