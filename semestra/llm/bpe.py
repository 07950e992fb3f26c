"""Byte-pair encoding and decoding of text columns with a tokenization automaton."""

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semestra.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from semestra.llm.corpus import make_text_udf
from semestra.llm.pre_split import PreTokenizer
from semestra.llm.token_automaton import TokenAutomaton

# The automaton runs once per distinct word of a piece, so larger pieces than usual pay off.
_CHUNK_BYTES = 2**21


class BpeTokenizer:
    """A byte-level BPE tokenizer from a JSON file of the ``tokenizers`` library, for columns.

    The compiled tables travel to the tasks; their size depends on the vocabulary alone. Special
    tokens in a text are recognised, but none is added, and nothing is truncated or padded.
    """

    def __init__(self, path: str | Path):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_definition(definition)
        special = {
            added["content"]: added["id"] for added in definition["added_tokens"]
        }
        vocabulary = definition["model"]["vocab"]
        size = max((vocabulary | special).values()) + 1
        self._encoder = _Encoder(definition, special, size)
        self._separator = b"" if definition["decoder"] else b" "
        byte_of = {letter: byte for byte, letter in enumerate(_bytes_to_unicode())}
        emitted = [None] * size
        for label, token in (vocabulary | special).items():
            is_masked = definition["decoder"] and label not in special
            emitted[token] = (
                bytes(map(byte_of.get, label)) if is_masked else label.encode()
            )
        self._labels = pa.array(emitted, pa.binary())

    def encode(self, text: Column | str) -> Column:
        """The token ids of a text. A null text has none."""
        return make_text_udf(self._encoder.encode, "array<int>", _CHUNK_BYTES)(text)

    def count(self, text: Column | str) -> Column:
        """The number of tokens of a text. A null text has none."""
        return make_text_udf(self._encoder.count, "bigint", _CHUNK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that the labels of the ids' arcs spell. Null and unknown ids spell nothing.

        A tokenizer without a decoder joins the labels with spaces. One with a byte-level decoder
        joins their bytes, and replaces what is no valid UTF-8.
        """
        labels, separator = self._labels, self._separator

        def emit(lists: pa.Array) -> pa.Array:
            tokens = pc.fill_null(lists.flatten(), -1).to_numpy()
            emitted = labels.take(
                pa.array(tokens, mask=(tokens < 0) | (tokens >= len(labels)))
            )
            bounds = sizes_to_offsets(pc.fill_null(lists.value_lengths(), 0).to_numpy())
            kept = sizes_to_offsets(emitted.is_valid().to_numpy(zero_copy_only=False))[
                bounds
            ]
            joined = pc.binary_join(to_list_array(emitted.drop_null(), kept), separator)
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()], "utf8"
            )

        return make_text_udf(emit, "string")(ids)


@lru_cache(maxsize=4)
def load_tokenizer(path: str | Path) -> BpeTokenizer:
    """The tokenizer of a file on the submitting machine, compiled once per process."""
    return BpeTokenizer(path)


def encode_documents(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """For each row, repeats and null ids included: ``doc_id``, token ``ids`` and ``n_tokens``."""
    encoded = documents.select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


class _Encoder:
    """Pre-splits texts, and runs the automaton over their distinct words."""

    def __init__(self, definition: dict, special: dict[str, int], size: int):
        model = definition["model"]
        ids = definition["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._automaton = TokenAutomaton(
            size, [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        )
        word_end = model["end_of_word_suffix"] or ""
        self._inner_symbols = np.array([ids[letter] for letter in _bytes_to_unicode()])
        self._final_symbols = np.array(
            [ids[letter + word_end] for letter in _bytes_to_unicode()]
        )
        self._splitter = PreTokenizer(definition)
        self._special = special
        any_special = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        self._around_special = re.compile(f"({any_special or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.Array:
        words, special_ids, bounds = self._split(texts)
        distinct = words.dictionary_encode()
        ids, id_bounds = self._automaton.encode(*self._symbols(distinct.dictionary))
        # Each special token counts as one more distinct word, which has one id.
        chosen = pc.fill_null(distinct.indices, -1).to_numpy().copy()
        chosen[chosen < 0] = len(distinct.dictionary) + np.arange(len(special_ids))
        sizes = np.append(np.diff(id_bounds), np.ones(len(special_ids), np.int64))
        ids = np.append(ids, special_ids).astype(np.int32)
        in_order = ids[concat_ranges(sizes_to_offsets(sizes)[chosen], sizes[chosen])]
        return to_list_array(in_order, sizes_to_offsets(sizes[chosen])[bounds])

    def count(self, texts: pa.Array) -> pa.Array:
        return self.encode(texts).value_lengths().cast(pa.int64())

    def _split(self, texts: pa.Array) -> tuple[pa.Array, list[int], list[int]]:
        """All words, with null for a special token; those tokens' ids; the bounds between texts."""
        words, special_ids, bounds = [], [], [0]
        for text in texts.to_pylist():
            for part in self._around_special.split(text or ""):
                if part in self._special:
                    words.append(None)
                    special_ids.append(self._special[part])
                else:
                    words += self._splitter.words(part)
            bounds.append(len(words))
        return pa.array(words, pa.string()), special_ids, bounds

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bounds = sizes_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8, bounds[-1])
        symbols = self._inner_symbols[data]
        symbols[bounds[1:] - 1] = self._final_symbols[data[bounds[1:] - 1]]
        return symbols, bounds


def _bytes_to_unicode() -> list[str]:
    """The letter that stands for each byte: itself if visible, else the next one from U+0100."""
    hidden = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    stand_ins = {byte: chr(256 + place) for place, byte in enumerate(hidden)}
    return [stand_ins.get(byte, chr(byte)) for byte in range(256)]


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, options)):
        raise ValueError("only plain BPE models are supported")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")
    for added in definition["added_tokens"]:
        is_normalised = added["normalized"] and definition["normalizer"]
        if is_normalised or added["single_word"] or added["lstrip"] or added["rstrip"]:
            raise ValueError(f"the added token {added['content']} must match literally")
