"""Vectorised tokenization and word and n-gram hashing, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from semestra.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    sliding_uint64,
    mix64,
    sizes_to_row_indices,
    concat_ranges,
)

# Unless an operator overrides it, a word is a run of these characters in the lower-cased text.
WORD_CHAR_PATTERN = r"[\pL\pN\pM]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words as byte ranges of UTF-8 ``data``. Text i contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, determined solely by its full byte sequence."""
        chunks = sliding_uint64(self.data)
        sizes = self.ends - self.starts
        heads = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(heads + sizes.astype(np.uint64) * GOLDEN_RATIO)
        long_word_idx = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_word_idx] - 1) // 8
        word_idx = long_word_idx[sizes_to_row_indices(tail_counts)]
        offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            chunks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        )
        tail_hashes = mix64(mix64(tails) + offset.astype(np.uint64) * GOLDEN_RATIO)
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def stems(self, max_chars: int) -> "Words":
        """Return the words truncated to their first ``max_chars`` characters."""
        ends = self.starts
        for _ in range(max_chars):
            lead_byte = self.data[ends]
            char_width = (
                1 + (lead_byte >= 0xC0) + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
            )
            ends = np.minimum(ends + char_width, self.ends)
        return self._replace(ends=ends)

    def spelt(self, selection: slice | np.ndarray) -> list[bytes]:
        """Return the selected words as byte strings."""
        data = memoryview(self.data)
        spans = zip(self.starts[selection].tolist(), self.ends[selection].tolist())
        return [data[start:end].tobytes() for start, end in spans]


def find_words(texts: pa.Array) -> Words:
    """Extract lower-cased runs of letters, digits and marks. Null texts yield no words."""
    data, offsets = encode_utf8_lines(pc.utf8_lower(texts))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    is_word_byte[non_ascii_idx] = _word_character_mask(data[non_ascii_idx])
    return _words_from_mask(data, is_word_byte, offsets)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace without normalising it. Null texts yield no words."""
    data, offsets = encode_utf8_lines(texts)
    return _words_from_mask(data, (data != ord(" ")) & (data - ord("\t") > 4), offsets)


def encode_utf8_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a single byte buffer of newline-terminated texts, and their offsets."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    lines = pc.binary_join_element_wise(texts, b"", b"\n")
    offsets = sizes_to_offsets(pc.binary_length(lines).to_numpy())
    return np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1]), offsets


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every sequence of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:count]
    for offset in range(1, n):
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_RATIO + word_hashes[offset : offset + count]
        )
    return ngram_hashes


def _words_from_mask(
    data: np.ndarray, is_word_byte: np.ndarray, offsets: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def _word_character_mask(data: np.ndarray) -> np.ndarray:
    """Return a per-byte mask of the word characters in a buffer of multi-byte characters."""
    offsets = np.append(np.flatnonzero(data >= 0xC0), len(data))
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    characters = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *buffers
    ).dictionary_encode()
    is_word_char = pc.match_substring_regex(characters.dictionary, WORD_CHAR_PATTERN)
    return np.repeat(is_word_char.take(characters.indices), np.diff(offsets))
