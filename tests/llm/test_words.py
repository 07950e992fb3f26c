"""Vectorized tokenization and hashing match a word-by-word reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from semestra.llm.corpus import iter_chunk_slices
from semestra.llm.words import find_words, hash_ngrams, split_on_whitespace
from tests.llm.samples import split_words

TEXTS = st.lists(
    st.none() | st.text("aB7_ .\n\t\0éЖİΣ— ́😀字", max_size=60), max_size=6
)


def spelt(words):
    spans = map(slice, words.bounds, words.bounds[1:])
    return [[word.decode() for word in words.spelt(span)] for span in spans]


@settings(deadline=None)
@given(TEXTS)
def test_words_stems_and_whitespace_tokens_match_reference(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    expected = [split_words(text) for text in texts]
    assert spelt(find_words(column)) == expected
    assert spelt(find_words(column).stems(2)) == [
        [word[:2] for word in row] for row in expected
    ]
    whitespace_tokens = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    assert spelt(split_on_whitespace(column)) == whitespace_tokens


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=40), max_size=40))
def test_ngrams_and_hashes_map_one_to_one(words):
    words = words + words + ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    hashes = find_words(pa.array([" ".join(words)])).hashes()
    for order in (1, 2, 3):
        ngrams = list(zip(*(words[offset:] for offset in range(order))))
        ngram_hashes = hash_ngrams(hashes, order).tolist()
        assert (
            len(set(ngrams))
            == len(set(ngram_hashes))
            == len(set(zip(ngrams, ngram_hashes, strict=True)))
        )


def test_chunks_cover_each_text_once_and_have_bounded_size():
    texts = pa.array(["x" * 100, None, "", "y" * 5000, *["z" * 300] * 20])
    chunks = list(iter_chunk_slices(texts, 1000))
    assert np.concatenate([np.arange(24)[chunk] for chunk in chunks]).tolist() == list(
        range(24)
    )
    assert max(chunk.stop - chunk.start for chunk in chunks) <= 3
    assert list(iter_chunk_slices(texts[:0])) == []
