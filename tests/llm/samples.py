"""Small test corpora. All texts, names and numbers are synthetic."""

import random

import regex
from pyspark.sql.functions import lit

from semestra.sources.tables import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi ne ru sa ti vo zé ñu да ло".split()

# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "identity identity_0 finding_0 place_0 fingerprint label score spans ids n_tokens item block "
    "term entity anchor digest start kept held_out content rank first a.b"
).split()


def generate_text(rng, num_words):
    """Generate a text of random synthetic words, a few of which occur frequently."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text):
    """Split text into lowercase words using the tokenisation rule shared by most operators."""
    return regex.findall(
        r"[\pL\pN\pM]+", "".join(char.lower()[0] for char in text or "")
    )


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark, rows):
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def documents_from_texts(spark, texts):
    """Create a documents DataFrame, using each text's index as its id."""
    return make_documents_df(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def make_edge_case_rows(first_id=10_000):
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows/ids."""
    rng = random.Random(11)
    duplicate_row = make_document(first_id + 6, generate_text(rng, 90))
    return [
        make_document(first_id, None, None, None),
        make_document(first_id + 1, ""),
        make_document(first_id + 2, " \t\r\n "),
        make_document(first_id + 3, "Single"),
        make_document(first_id + 4, generate_text(rng, 20_000), lang=None),
        make_document(
            first_id + 5, "x" * 5000 + " İstanbul ΟΔΟΣ é  😀\0", source=None
        ),
        duplicate_row,
        duplicate_row,
        make_document(first_id + 7, generate_text(rng, 80)),
        make_document(first_id + 7, generate_text(rng, 80)),
        make_document(None, generate_text(rng, 80)),
        make_document(None, None, None, None),
        make_document(2**63 - 1, generate_text(rng, 3)),
        make_document(-(2**63), generate_text(rng, 30)),
    ]


def with_conflicting_columns(documents):
    return documents.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def extended(rows):
    """Append the values that ``with_conflicting_columns`` adds to each row."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
