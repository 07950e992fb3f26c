"""Text normalisation and pre-tokenization for byte-level BPE tokenizers."""

import json
import unicodedata
from functools import cached_property

import regex
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

# The two common split patterns: one keeps each word's leading space and the other drops it.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": BARE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


class PreTokenizer:
    """Applies the normaliser and pre-tokenizer from a tokenizer definition.

    The two common configurations each have a single-regex fast path. Other configurations, and text
    whose handling could vary by Unicode version, fall back to the slower ``tokenizers`` library.
    """

    def __init__(self, definition: dict):
        normaliser = definition["normalizer"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        *steps, last_step = [
            *(normaliser.get("normalizers", [normaliser]) if normaliser else []),
            *pre_tokenizer.get("pretokenizers", [pre_tokenizer]),
        ]
        if last_step.get("type") != "ByteLevel":
            raise ValueError("only byte-level tokenizers are supported")
        no_prefix_space = not last_step["add_prefix_space"]
        uses_regex = last_step["use_regex"]
        self._keeps_spaces = no_prefix_space and uses_regex and not steps
        self._folds = no_prefix_space and not uses_regex and steps == _NORMALIZER_STEPS
        empty_model = definition["model"] | {"vocab": {}, "merges": []}
        self._rules_json = json.dumps(
            definition | {"model": empty_model, "added_tokens": []}
        )

    def words(self, text: str) -> list[str]:
        """Normalise text and split it into words. The text must not contain special tokens."""
        if self._keeps_spaces and _is_stable_nfc(text):
            return regex.findall(SPACE_PREFIXED_WORD_PATTERN, text)
        if self._folds and _is_stable_nfc(text):
            # Tokenizers lowercase each character independently, without Python's final-sigma rule.
            return regex.findall(BARE_WORD_PATTERN, text.replace("Σ", "σ").lower())
        if self._rules.normalizer:
            text = self._rules.normalizer.normalize_str(text)
        decode = ByteLevel().decode
        return [
            decode([word])
            for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._rules_json)


def _is_stable_nfc(text: str) -> bool:
    """Return whether text is NFC and all its code points are assigned in Python's Unicode database."""
    return text.isascii() or (
        unicodedata.is_normalized("NFC", text)
        and "Cn" not in map(unicodedata.category, set(text))
    )
