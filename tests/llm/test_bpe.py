"""Compare the tokenization automaton with a reference BPE and the ``tokenizers`` library."""

import json
import os
import unicodedata
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from semestra.llm import bpe, queries
from semestra.llm.arrays import sizes_to_offsets
from semestra.llm.pre_split import PreTokenizer
from semestra.llm.token_automaton import NONE, START_STATE, TokenAutomaton
from tests.llm.samples import (
    make_document,
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, fetch_sql_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aA' \t\n.!1²éßİΣ字😀\0\x1c\x85 ́ Å﻿￿\U00010d50",
    *[
        "'s",
        "'ll",
        "  ",
        "the",
        "aaaaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
    "</w>",
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_bpe_merge(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            if result[-1:] == [left] and token == right:
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return list(word)


def random_merges(rng, num_symbols, num_merges):
    tokens = rng.choices(range(num_symbols), k=400)
    merges = []
    for merged in range(num_symbols, num_symbols + num_merges):
        merges.append((*rng.choice(list(pairwise(tokens))), merged))
        tokens = reference_bpe_merge(tokens, merges[-1:])
    return merges


def test_automaton_accepts_exactly_the_canonical_tokenizations(dice):
    for _ in range(10):
        merges, token_symbols = random_merges(dice, 2, 8), [[0], [1]]
        for left, right, _ in merges:
            token_symbols.append(token_symbols[left] + token_symbols[right])
        automaton = TokenAutomaton(10, merges)
        paths = np.array(list(product(range(10), repeat=3)))
        states = np.full(len(paths), START_STATE)
        for tokens in paths.T:
            states = np.where(states == NONE, NONE, automaton.step(states, tokens))
        for path, state in zip(paths.tolist(), states):
            word = [symbol for token in path for symbol in token_symbols[token]]
            assert (state != NONE) == (reference_bpe_merge(word, merges) == path)


def test_automaton_encoding_matches_reference_bpe(dice):
    for num_symbols in (1, 2, 3) * 5:
        merges = random_merges(dice, num_symbols, 5 * num_symbols)
        words = [dice.choices(range(num_symbols), k=length) for length in range(60)]
        ids, offsets = TokenAutomaton(num_symbols + len(merges), merges).encode(
            np.array(sum(words, [])), sizes_to_offsets([len(word) for word in words])
        )
        actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert actual == [reference_bpe_merge(word, merges) for word in words]


@pytest.mark.parametrize(
    "merges",
    [[(3, 0, 4), (0, 1, 3)], [(0, 1, 3), (1, 0, 3)], [(0, 1, 3), (1, 2, 4), (0, 4, 5)]],
    ids=["used too early", "made twice", "unreachable"],
)
def test_rejects_invalid_merges(merges):
    with pytest.raises(ValueError, match="merge"):
        TokenAutomaton(6, merges)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_tokenizer_matches_library_on_assigned_characters(name):
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))
    nfc_stable_chars = [
        char
        for char in map(chr, range(0x20000))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
        and unicodedata.is_normalized("NFC", f"q{char}1")
    ]
    text = "".join(f"q{char}1" for char in nfc_stable_chars)
    normalised = (
        reference.normalizer.normalize_str(text) if reference.normalizer else text
    )
    expected = reference.pre_tokenizer.pre_tokenize_str(normalised)
    actual = PreTokenizer(json.loads(get_tokenizer_path(name).read_text())).words(text)
    decode = ByteLevel().decode
    assert [
        (a, b) for a, (b, _) in zip(actual, expected, strict=True) if a != decode([b])
    ] == []


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_library_on_edge_cases(spark, dice, name):
    texts = [
        "".join(dice.choices(EDGE_CASE_FRAGMENTS, k=dice.randint(1, 12)))
        for _ in range(2000)
    ]
    rows = [
        make_document(*id_and_text) for id_and_text in enumerate(texts)
    ] + make_edge_case_rows()
    tokenizer = bpe.load_tokenizer(get_tokenizer_path(name))
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer
    )
    expected = []
    for doc_id, text, *_ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, ids, len(ids), reference.decode(ids, skip_special_tokens=False))
        )
    assert_same_rows(
        encoded_df.withColumn("text", tokenizer.decode("ids")).collect(), expected
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_sql = "VALUES (array(320, -1, NULL, 99999, 321)), (NULL), (array())"
    decoded_df = spark.sql(ids_sql).select(
        queries.corpus_tokenizer().decode(col("col1"))
    )
    assert [text for (text,) in decoded_df.collect()] == ["a</w> b</w>", "", ""]


def test_encode_handles_empty_table_and_null_text(spark, no_documents):
    tokenizer = queries.corpus_tokenizer()
    assert bpe.encode_documents(no_documents, tokenizer).collect() == []
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, [make_document(1, None)]), tokenizer
    )
    assert_same_rows(encoded_df.collect(), [(1, [], 0)])


def test_query_matches_library_on_sample_data(spark, sample_dir):
    reference = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    expected = []
    for doc_id, text in fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents"
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir).collect(), expected)
