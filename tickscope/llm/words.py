"""Tokenizers that split a block of texts into dictionary-encoded words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickscope.llm.arrays import to_binary_array, flatten_bytes

# Non-ASCII code points classified as whitespace in any Unicode version.
_MULTIBYTE_SPACES = (
    *(0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B)),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


class TokenizedTexts(NamedTuple):
    """Text `i` consists of the words `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lower_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = _dictionary_encode(token_lists.flatten(), token_lists.offsets.to_numpy())
    return _filter_vocabulary(words, pc.not_equal(words.distinct, ""))


def tokenize_alphabetic(texts: pa.Array) -> TokenizedTexts:
    """Return the words that contain a letter, lowercased and reduced to letters and marks."""
    words = lower_words(texts)
    lowercased = pc.utf8_lower(words.distinct)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"^\PL+|[^\pL\pM]+", ""
    )
    normalized = _dictionary_encode(
        pc.replace_with_mask(lowercased, has_non_alpha, stripped), words.offsets
    )
    words = normalized._replace(codes=normalized.codes[words.codes])
    return _filter_vocabulary(words, pc.not_equal(words.distinct, ""))


def spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly into binary tokens that retain their leading whitespace.

    A text is split only where a space or newline follows a non-whitespace character.
    """
    data, offsets = flatten_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    is_start[_multibyte_space_ends(data)] = False
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return _dictionary_encode(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _multibyte_space_ends(data: np.ndarray) -> np.ndarray:
    lead_positions = np.flatnonzero((data == 0xC2) | (data >= 0xE1))
    ends = []
    for code_point in _MULTIBYTE_SPACES:
        encoded = chr(code_point).encode()
        positions = lead_positions[lead_positions + len(encoded) <= len(data)]
        for byte in encoded:
            positions = positions[data[positions] == byte] + 1
        ends.append(positions)
    return np.concatenate(ends)


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _filter_vocabulary(words: TokenizedTexts, mask: pa.Array) -> TokenizedTexts:
    numpy_mask = mask.to_numpy(zero_copy_only=False)
    codes = np.where(numpy_mask, np.cumsum(numpy_mask, dtype=np.int32) - 1, -1)[
        words.codes
    ]
    offsets = words.offsets - np.searchsorted(np.flatnonzero(codes < 0), words.offsets)
    return TokenizedTexts(words.distinct.filter(mask), codes[codes >= 0], offsets)
