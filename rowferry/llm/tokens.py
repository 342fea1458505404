"""Exact token counting that returns only the counts, never the tokens."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from rowferry.llm.arrays import (
    slice_by_bytes,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from rowferry.llm.corpus import as_binary_column

Encoder = Callable[[list[str]], list[int]]

_MAX_VOCABULARY_BYTES = 1 << 28
_BLOCK_BYTES = 1 << 22
_ENCODE_BATCH_BYTES = 1 << 14
_MAX_REMEMBERED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 32

# Rank files do not include a pre-tokenization pattern, so use the standard byte-level BPE pattern.
_TIKTOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# For `.json` tokenizers: normalizers that never look across whitespace, and pre-tokenizers that split where it begins.
_LOCAL_NORMALIZERS = ("NFC", "NFD", "Lowercase")
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WHITESPACE_PRE_TOKENIZERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_WORD_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Even if the tokenizer config allows splitting, these texts must have the same token counts with and without it.
_PROBE_TEXTS = (
    "It's a test of the U.S. 1 234 ,  in a way! ",
    "one.\ntwo;\r\n\r\n\tthree)\n\n    four\nfive\tsix",
    "and \u0301 <|endoftext|> </s> день 日本 \u2581 x",
)


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    *,
    folder: str | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens` (the token count of the full text, without adding special tokens) and `n_bytes`.

    `vocabulary` is a tokenizers `.json` file, a sentencepiece `.model`, or a `.tiktoken` rank file trained with the
    standard byte-level split pattern. Relative paths are resolved against `folder`, which defaults to $TOKENIZER_DIR.
    The file is read on the driver and broadcast, so executors do not need access to it.

    Texts are split at whitespace that no token can span. Segments repeat often, so each task caches their token counts,
    encodes cache misses in batches of equal byte size, and sums the counts per text. The tokenizer config determines
    whether splitting is safe: if a token may contain a space or a step is unknown, texts are encoded whole. A text
    without ASCII whitespace is never split, however long. Null and empty texts have zero tokens. No shuffle is needed.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"{path} is no vocabulary: its name must end in one of {', '.join(_LOADERS)}"
        )
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    counter = _TokenCounter(
        path.suffix, docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    )
    count_udf = arrow_udf(lambda texts: counter.count(texts), "bigint")
    text = as_binary_column(text_col)
    return docs.withColumns(
        {"n_bytes": length(text).cast("bigint"), "n_tokens": count_udf(text)}
    )


class SplitRule(NamedTuple):
    """Defines where a text may be split: where whitespace begins, or only before a single space if `lone_space` is set.

    `skip` bytes are dropped after each split point, for tokenizers that add their own prefix space.
    """

    lone_space: bool
    skip: int

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all segment boundaries, including text boundaries."""
        inner = data[1:-1]
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.lone_space:
            is_space = (inner == 0x20) & (data[2:] > 0x20)
        else:
            is_space = (inner == 0x20) | ((inner >= 0x09) & (inner <= 0x0D))
        candidates = np.flatnonzero(is_space & (data[:-2] > 0x20)) + 1
        # These UTF-8 lead bytes cover all non-ASCII whitespace and sentencepiece's space marker.
        is_boundary[candidates] = (data[candidates - 2] != 0xC2) & ~np.isin(
            data[candidates - 3], (0xE1, 0xE2, 0xE3)
        )
        is_boundary[np.maximum(offsets - 1, 0)] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class _LoadedTokenizer(NamedTuple):
    """A tokenizer and the split rules its config allows, most granular first."""

    encode: Encoder
    rules: list[SplitRule]


def _load_tokenizers(content: bytes) -> _LoadedTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rules = [SplitRule(False, 0)] if _splits_on_whitespace(json.loads(content)) else []
    return _LoadedTokenizer(
        lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ),
        rules,
    )


def _splits_on_whitespace(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def is_whitespace_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True) and not step["add_prefix_space"]
        if step["type"] == "Split":
            keeps_matches = (step["behavior"], step["invert"]) == ("Removed", True)
            return keeps_matches and step["pattern"].get("Regex") in (
                _WORD_SPLIT_PATTERN,
                _TIKTOKEN_SPLIT_PATTERN,
            )
        return step["type"] in _WHITESPACE_PRE_TOKENIZERS

    added_tokens = config.get("added_tokens", [])
    normalizers = get_steps("normalizer", "normalizers")
    return (
        not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in added_tokens
        )
        and all(
            step["type"] in _LOCAL_NORMALIZERS or step == _WHITESPACE_NORMALIZER
            for step in normalizers
        )
        and any(
            map(is_whitespace_splitter, get_steps("pre_tokenizer", "pretokenizers")[:1])
        )
    )


def _load_sentencepiece(content: bytes) -> _LoadedTokenizer:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    pieces = (
        processor.id_to_piece(token_id).replace("\u2581", " ")
        for token_id in range(len(processor))
    )
    rules = (
        []
        if any(" " in piece.lstrip(" ") for piece in pieces)
        else [SplitRule(True, 0), SplitRule(True, 1)]
    )
    return _LoadedTokenizer(
        lambda texts: list(map(len, processor.encode(texts, num_threads=1))), rules
    )


def _load_tiktoken(content: bytes) -> _LoadedTokenizer:
    from tiktoken import Encoding

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = Encoding(
        "ranks",
        pat_str=_TIKTOKEN_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return _LoadedTokenizer(
        lambda texts: [len(encoding.encode_ordinary(text)) for text in texts],
        [SplitRule(False, 0)],
    )


_LOADERS = {
    ".json": _load_tokenizers,
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
}


class _TokenCounter:
    """Per-task tokenizer with a cache of token counts by segment."""

    def __init__(self, kind: str, content: Broadcast):
        self._kind, self._content = kind, content
        self._known: dict[bytes, int] = {}

    @cached_property
    def _tokenizer(self) -> _LoadedTokenizer:
        return _LOADERS[self._kind](self._content.value)

    @cached_property
    def _rule(self) -> SplitRule | None:
        """The most granular allowed split rule that preserves the token count of every probe text, or None."""
        probes = pa.array([probe.encode() for probe in _PROBE_TEXTS])
        expected = self._tokenizer.encode(list(_PROBE_TEXTS))
        for rule in self._tokenizer.rules:
            counts_match = self._in_pieces(probes, rule).tolist() == expected
            self._known.clear()
            if counts_match:
                return rule
        return None

    def count(self, texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for rows in slice_by_bytes(texts, _BLOCK_BYTES):
            block = texts[rows]
            counts[rows] = (
                self._whole(block)
                if self._rule is None
                else self._in_pieces(block, self._rule)
            )
        return pa.array(counts)

    def _whole(self, texts: pa.Array, skip: int = 0) -> np.ndarray:
        counts = []
        for rows in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            decoded = [
                text[skip:].decode(errors="replace") for text in texts[rows].to_pylist()
            ]
            counts += self._tokenizer.encode(decoded)
        return np.array(counts, np.int64)

    def _in_pieces(self, texts: pa.Array, rule: SplitRule) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(texts)
        bounds = rule.cuts(data, offsets)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        dict_encoded = segments.dictionary_encode()
        counts = self._remembered(dict_encoded.dictionary, rule.skip)[
            dict_encoded.indices.to_numpy()
        ]

        # The first segment of a text does not follow a split point, so encode it without skipping any bytes.
        text_bounds = np.searchsorted(bounds, offsets)
        first_indices = np.unique(text_bounds)[:-1]
        counts[first_indices] = self._whole(segments.take(first_indices))
        return np.diff(lengths_to_offsets(counts)[text_bounds])

    def _remembered(self, segments: pa.Array, skip: int) -> np.ndarray:
        keys = segments.to_numpy(zero_copy_only=False)
        cache = self._known
        counts = np.array([cache.get(key, -1) for key in keys], np.int64)
        misses = np.flatnonzero(counts < 0)
        counts[misses] = self._whole(segments.take(misses), skip)
        # Frequent segments tend to appear early, so stop inserting once the cache is full rather than evicting.
        to_cache = misses[: _MAX_REMEMBERED_PIECES - len(cache)]
        new_entries = zip(keys[to_cache], counts[to_cache].tolist())
        cache.update(
            (key, count)
            for key, count in new_entries
            if len(key) <= _MAX_CACHED_PIECE_BYTES
        )
        return counts
