"""Count byte-level BPE tokens without materializing them.

A pre-token starts as one symbol per byte, and each merge combines two symbols into one, so its token
count is its byte length minus its merge count. Spark splits the texts into roughly word-sized segments,
and each task caches the count per distinct segment. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    octet_length,
    size,
    split,
    transform,
)
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.text import extract_matches, null_to_empty
from riskloom.runtime import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_LATIN_LETTER = r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]"
_LATIN_WORD_PATTERN = re.compile(f" ?{_LATIN_LETTER}+")
# A pre-token never crosses from non-whitespace into whitespace, or from a letter into punctuation.
_SEGMENT_PATTERN = rf"(?U)\s*+(?:{_LATIN_LETTER}++(?=[\s.,;:!?])|\S+)|\s+"

_REMEMBERED_STRETCHES = 1_300_000
_REMEMBERED_LENGTH = 32


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row of `docs`.

    Counts match the `tokenizers` library's output for `tokenizer_file`, which defaults to
    `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. No BOS or EOS token is added, and a special token
    that appears literally in a text counts as one token. The file is read only on the driver.

    A null or empty text has zero tokens, and texts are never truncated. Among identical pairs, the
    leftmost is merged first. Rows with null ids and duplicate rows are preserved, empty input
    produces empty output, and other columns are ignored.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    config = json.loads(path.read_bytes())
    text = null_to_empty("text")
    _check_supported(config)
    ship_library(docs.sparkSession)
    count_cache = docs.sparkSession.sparkContext.broadcast(
        _SegmentCountCache(MergeTable(_parse_merges(config)))
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = batch["stretches"].flatten().dictionary_encode()
            counts_by_segment = np.fromiter(
                map(count_cache.value.__getitem__, segments.dictionary.to_numpy(False)),
                np.int64,
            )
            cumulative_counts = np.cumulative_sum(
                counts_by_segment[segments.indices], include_initial=True
            )
            text_offsets = np.cumulative_sum(
                batch["stretches"].value_lengths().to_numpy(), include_initial=True
            )
            n_tokens = (
                np.diff(cumulative_counts[text_offsets]) + batch["n_special"].to_numpy()
            )
            yield batch.select(["doc_id", "n_bytes"]).append_column(
                "n_tokens", pa.array(n_tokens)
            )

    parts = _split_on_special_tokens(text, config)
    return docs.select(
        col("doc_id").cast("long"),
        octet_length(text).cast("long").alias("n_bytes"),
        (size(parts) - 1).alias("n_special"),
        flatten(
            transform(parts, lambda part: extract_matches(part, _SEGMENT_PATTERN))
        ).alias("stretches"),
    ).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class MergeTable:
    """Lookup table of BPE merge rules, built from byte string pairs in rank order."""

    def __init__(self, pairs: Iterable[tuple[bytes, bytes]]):
        pairs, symbol_ids = list(pairs), {bytes([byte]): byte for byte in range(256)}
        self._merged = [
            symbol_ids.setdefault(first + second, len(symbol_ids))
            for first, second in pairs
        ]
        # Merge ranks indexed by left symbol, then right symbol. The last entry is for the "no symbol" sentinel, -1.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(symbol_ids) + 1)]
        for rank, (first, second) in enumerate(pairs):
            self._ranks[symbol_ids[first]][symbol_ids[second]] = rank

    def count_merges(self, pre_token: bytes) -> int:
        """Return the number of BPE merges applied to `pre_token`.

        Symbols are stored in a doubly linked list, with adjacent pairs in a min-heap keyed by rank. Entries
        invalidated by a neighbouring merge are skipped when popped, giving O(n log n) time for n bytes.
        """
        ranks = self._ranks
        length = len(pre_token)
        symbols = [*pre_token, -1]
        n_merges = 0
        next_positions = list(range(1, length + 1))
        prev_positions = list(range(-1, length))
        heap = [
            (rank, pos)
            for pos in range(length)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_positions[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = self._merged[rank]
            prev_pos = prev_positions[left]
            next_pos = next_positions[right]
            symbols[left], symbols[right] = merged, -1
            next_positions[left], prev_positions[next_pos] = next_pos, left
            n_merges += 1
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, (rank, left))
        return n_merges


class _SegmentCountCache(dict):
    """Lazily populated cache of token counts per segment, cleared when full to bound memory use."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self._table = table
        self._splitter = ByteLevel(add_prefix_space=False)

    def __missing__(self, segment: str) -> int:
        if _LATIN_WORD_PATTERN.fullmatch(segment):
            count = self._in_piece(segment.encode())
        else:
            offsets = (offset for _, offset in self._splitter.pre_tokenize_str(segment))
            count = sum(
                self._in_piece(segment[start:end].encode()) for start, end in offsets
            )
        if len(self) >= _REMEMBERED_STRETCHES:
            self.clear()
        if len(segment) <= _REMEMBERED_LENGTH:
            self[segment] = count
        return count

    def _in_piece(self, pre_token: bytes) -> int:
        return len(pre_token) - self._table.count_merges(pre_token)


def _split_on_special_tokens(text: Column, config: Mapping) -> Column:
    tokens_longest_first = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    return (
        split(text, "|".join(map(re.escape, tokens_longest_first)))
        if tokens_longest_first
        else array(text)
    )


def _parse_merges(config: Mapping) -> Iterator[tuple[bytes, bytes]]:
    """Yield the merge rules as byte string pairs.

    The tokenizer file maps printable bytes to themselves and the rest to code points starting at U+0100.
    """
    non_printable_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    code_point_to_byte = dict(enumerate(non_printable_bytes, start=256))
    for merge in config["model"]["merges"]:
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        yield first.translate(code_point_to_byte).encode("latin-1"), second.translate(
            code_point_to_byte
        ).encode("latin-1")


def _check_supported(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_features += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_features += (
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_features)
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers are supported, without normalizer, affixes or dropout"
        )
