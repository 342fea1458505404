"""Tokenize text into case-folded words, defined as runs of letters and digits.

In scripts that are written without spaces, each character counts as a word.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import get_bytes_and_offsets, lengths_to_offsets

_WORD = re.compile(r"\w+")
_INLINE_SEPARATOR = re.compile(r"[^\w\n]")

# Thai and Lao, Burmese, Khmer, Japanese kana, and CJK ideographs.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\uff66-\uff9f"
    r"\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)

# Translation table that lowercases A-Z, maps ASCII non-word characters to spaces, and preserves all other UTF-8 bytes.
_ASCII_FOLDING = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)).lower())


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `index` points into the vocabulary `distinct`, and `offsets` marks text boundaries."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def bare_words(text: bytes) -> list[str]:
    """Tokenize a single text. Invalid UTF-8 bytes act as word separators."""
    return _WORD.findall(_normalize_text(text))


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Tokenize a batch of texts like `bare_words` and dictionary-encode the result, avoiding a Python object per word.

    Texts are first split using ASCII rules, so the slower Unicode rules only run on the distinct segments.
    """
    data, offsets = get_bytes_and_offsets(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_ASCII_FOLDING)),
    ]
    split = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    segments = split.values.dictionary_encode()
    vocabulary, indices_by_segment = _tokenize_pieces(
        segments.dictionary.view(pa.large_binary())
    )
    word_indices = indices_by_segment.take(segments.indices)
    return EncodedWords(
        vocabulary,
        word_indices.values.to_numpy(),
        word_indices.offsets.to_numpy()[split.offsets.to_numpy()],
    )


def _normalize_text(text: bytes) -> str:
    casefolded = text.decode(errors="replace").casefold()
    return (
        casefolded
        if casefolded.isascii()
        else _UNSPACED_SCRIPTS.sub(r" \g<0> ", casefolded)
    )


def _tokenize_pieces(segments: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the vocabulary of `segments` and a list of word indices for each segment."""
    lines = _INLINE_SEPARATOR.sub(
        " ", _normalize_text(b"\n".join(segments.to_numpy(zero_copy_only=False)))
    )
    split = pc.ascii_split_whitespace(
        pc.split_pattern(pa.array([lines], pa.large_string()), "\n").values
    )
    non_empty = pc.binary_length(split.values).to_numpy() > 0
    words = split.values.filter(non_empty).cast(pa.string()).dictionary_encode()
    return words.dictionary, pa.LargeListArray.from_arrays(
        lengths_to_offsets(non_empty)[split.offsets.to_numpy()], words.indices
    )
