"""Information-theoretic PII sanitisation, based on Sánchez and Batet (2016).

Every direct identifier is a protected entity e and is generalised to its kind. Co-occurring terms
can still re-identify it. The information content of e is -log p(e) bits, of which a term t
discloses PMI(e; t) = log p(e | t) / p(e); both are estimated from corpus document frequencies.

A term that exceeds the disclosure limit is generalised to a prefix, or redacted if the prefix also
exceeds the limit. Only documents that contain the entity are modified.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    log2,
    xxhash64,
)

from semestra.llm.arrays import sizes_to_offsets, sizes_to_row_indices, find_run_offsets
from semestra.llm.corpus import (
    identity,
    join_annotations,
    iter_chunk_slices,
    make_text_udf,
)
from semestra.llm.identifiers import PREFILTER_PATTERN, Span, find_identifiers
from semestra.llm.words import Words, find_words
from semestra.operators.joins import join_key_aggregates
from semestra.operators.sizing import materialise_for_join
from semestra.sources.scratch import materialise

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)
_SPAN_TYPE = pa.struct(
    zip(Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.string()])
)
_ENTITY_TERMS_SCHEMA = "array<struct<entities: array<string>, terms: array<bigint>>>"
_ENTITY_TERMS_TYPE = pa.struct(
    [("entities", pa.list_(pa.string())), ("terms", pa.list_(pa.int64()))]
)


class DisclosurePolicy(NamedTuple):
    """Disclosure limit and term generalisation settings.

    A term co-occurs with an entity if it appears anywhere in the same document. ``max_disclosure``
    is the largest fraction of the entity's information content that a term may disclose.
    """

    max_disclosure: float = 0.8
    stem_characters: int = 3


def personal_spans(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id`` and sorted PII ``spans`` for every row, including duplicates and null ids.

    Each span has a kind (an identifier kind or ``TERM_KIND``), a code point range and a
    replacement. A null text has no spans.
    """
    clean_docs, pii_docs, risky_terms = _split_by_pii(documents, policy)
    spans = make_text_udf(partial(_find_redaction_spans, policy), _SPANS_SCHEMA)(
        "text", risky_terms
    )
    empty_spans = array().cast(_SPANS_SCHEMA)
    return pii_docs.select("doc_id", spans.alias("spans")).union(
        clean_docs.select("doc_id", empty_spans)
    )


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact every PII span and update ``n_chars`` if present, preserving all rows and columns.

    Rows without an identifier, including those with null text, are returned unchanged. When spans
    overlap, the first span's replacement covers all of them.
    """
    clean_docs, pii_docs, risky_terms = _split_by_pii(documents, policy)
    redacted_text = make_text_udf(partial(_redact_texts, policy), "string")(
        "text", risky_terms
    )
    redacted_docs = pii_docs.withColumn("text", redacted_text).drop(
        pii_docs.columns[-1]
    )
    if "n_chars" in documents.columns:
        redacted_docs = redacted_docs.withColumn("n_chars", length("text"))
    return clean_docs.union(redacted_docs)


def _split_by_pii(
    documents: DataFrame, policy: DisclosurePolicy
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the rows without identifiers, the rows with them, and a column of their risky terms.

    Rows without identifiers are never shuffled. Rows with identifiers are materialised, because
    filtering and processing them in the same task would require two Python workers.
    """
    has_pii = make_text_udf(_contains_identifiers, "boolean")("text")
    pii_docs = materialise(documents.where(has_pii))
    entities_and_terms = make_text_udf(
        partial(_extract_entities_and_terms, policy), _ENTITY_TERMS_SCHEMA
    )("text")
    pairs = _build_entity_term_pairs(
        materialise(
            pii_docs.select(identity().alias("identity"), inline(entities_and_terms))
        )
    )
    risky_pairs = join_key_aggregates(
        pairs, _find_disclosing_pairs(documents, pairs, policy), ["entity", "term"]
    )
    risky_terms_by_doc = risky_pairs.groupBy("identity").agg(
        collect_set("term").alias("terms")
    )
    annotated_docs, annotation_col = join_annotations(pii_docs, risky_terms_by_doc)
    return documents.where(~has_pii), annotated_docs, col(annotation_col)["terms"]


def _build_entity_term_pairs(entities_and_terms: DataFrame) -> DataFrame:
    """Build (``identity``, ``entity``, ``term``) rows with the document frequency ``with_entity``.

    Entities that occur in the same set of rows have identical disclosure results, so they are
    deduplicated to one representative. A list of addresses that occur nowhere else therefore
    produces no more pairs than a single address.
    """
    mentions = entities_and_terms.select(
        "identity", explode("entities").alias("entity")
    )
    mentions = mentions.withColumn("entity", xxhash64("entity"))
    doc_set_hash = F.sum(xxhash64("identity").cast("decimal(38,0)")).alias("holders")
    representatives = (
        mentions.groupBy("entity")
        .agg(count("*").alias("with_entity"), doc_set_hash)
        .groupBy("with_entity", "holders")
        .agg(F.min("entity").alias("entity"))
    )
    deduplicated_mentions = join_key_aggregates(
        mentions.distinct(), representatives.drop("holders"), ["entity"]
    )
    joined = entities_and_terms.join(
        materialise_for_join(deduplicated_mentions), "identity"
    )
    return joined.select(
        "identity", "entity", "with_entity", explode("terms").alias("term")
    )


def _find_disclosing_pairs(
    documents: DataFrame, pairs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that exceed the disclosure limit.

    Disclosure increases with ``with_both`` and decreases with ``with_entity``. A term that is safe
    at the worst-case value of both is safe in all its pairs, so it is pruned before the term counts
    are joined back to the pairs.
    """
    exceeds_limit = _exceeds_max_disclosure(documents.count(), policy)
    cooccurrence_count = count("*").alias("with_both")
    pair_counts = materialise(
        pairs.groupBy("entity", "with_entity", "term").agg(cooccurrence_count)
    )
    worst_case_counts = pair_counts.groupBy("term").agg(
        F.min("with_entity").alias("with_entity"), F.max("with_both").alias("with_both")
    )
    candidate_term_counts = (
        documents.select("text")
        .mapInArrow(
            partial(_count_document_frequencies, policy),
            "term bigint, documents bigint",
        )
        .join(materialise_for_join(worst_case_counts), "term")
        .groupBy(*worst_case_counts.columns)
        .agg(F.sum("documents").alias("with_term"))
        .where(exceeds_limit)
        .select("term", "with_term")
    )
    candidate_pairs = join_key_aggregates(pair_counts, candidate_term_counts, ["term"])
    return candidate_pairs.where(exceeds_limit).select("entity", "term")


def _exceeds_max_disclosure(num_documents: int, policy: DisclosurePolicy) -> Column:
    """Build a predicate that is true for pairs that exceed the disclosure limit.

    Uses the document frequencies ``with_entity``, ``with_term`` and ``with_both``. To reduce noise,
    p(e | t) is smoothed towards p(e) with a pseudo-count of ``1 - max_disclosure``. By Bernoulli's
    inequality, smoothing never makes a term safe if it occurs only with the entity.
    """
    prior = col("with_entity") / num_documents
    prior_weight = max(1 - policy.max_disclosure, 0)
    posterior = (col("with_both") + prior_weight * prior) / (
        col("with_term") + prior_weight
    )
    return log2(posterior) > (1 - policy.max_disclosure) * log2(prior)


def _compute_term_keys(words: Words, policy: DisclosurePolicy) -> np.ndarray:
    """Return two rows of hash keys: one for the words and one for their stems."""
    return np.stack(
        [words.hashes(), ~words.stems(policy.stem_characters).hashes()]
    ).view(np.int64)


def _count_document_frequencies(
    policy: DisclosurePolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunk(texts: pa.Array) -> pa.Table:
        words = find_words(texts)
        term_ids, terms = pd.factorize(_compute_term_keys(words, policy).ravel())
        term_doc_pairs = np.sort(
            term_ids << 32 | np.tile(sizes_to_row_indices(words.counts), 2)
        )
        return pa.table(
            {
                "term": terms,
                "n": np.bincount(
                    term_doc_pairs[find_run_offsets(term_doc_pairs)[:-1]] >> 32
                ),
            }
        )

    for batch in batches:
        counts = pa.concat_tables(
            count_chunk(batch["text"][chunk])
            for chunk in iter_chunk_slices(batch["text"])
        )
        totals = counts.group_by("term", use_threads=False).aggregate([("n", "sum")])
        yield from totals.rename_columns({"n_sum": "documents"}).to_batches()


class _PiiDocument:
    """A text with its identifier spans and the words that do not overlap them."""

    def __init__(self, text: str, identifiers: list[Span], policy: DisclosurePolicy):
        self._text = text
        self._identifiers = identifiers
        self._policy = policy
        words = find_words(pa.array([text]))
        code_point_offsets = sizes_to_offsets(words.data & 0xC0 != 0x80)
        starts = code_point_offsets[words.starts]
        ends = code_point_offsets[words.ends]
        is_masked = np.zeros(len(text), bool)
        for span in identifiers:
            is_masked[span.start : span.end] = True
        masked_prefix_sums = sizes_to_offsets(is_masked)
        is_unmasked_word = masked_prefix_sums[starts] == masked_prefix_sums[ends]
        self._starts = starts[is_unmasked_word]
        self._ends = ends[is_unmasked_word]
        self._keys = _compute_term_keys(words, policy)[:, is_unmasked_word]

    def contents(self) -> tuple[list[str], np.ndarray]:
        """Return the text's distinct normalised entities and distinct term keys."""
        entities = set()
        for kind, start, end, _ in self._identifiers:
            value = self._text[start:end].lower()
            value = (
                "".join(filter(str.isdigit, value))
                if kind in ("card", "phone")
                else value
            )
            entities.add(f"{kind}:{value}")
        return sorted(entities), np.unique(self._keys)

    def term_spans(self, risky_terms: list[int]) -> Iterator[Span]:
        """Yield a span for each risky term occurrence, using its stem as the replacement if safe."""
        is_risky, has_risky_stem = np.isin(self._keys, risky_terms)
        for word_index in np.flatnonzero(is_risky):
            start = int(self._starts[word_index])
            end = int(self._ends[word_index])
            stem_end = start + self._policy.stem_characters
            can_generalise = stem_end < end and not has_risky_stem[word_index]
            yield Span(
                TERM_KIND,
                start,
                end,
                (
                    f"{self._text[start:stem_end]}…"
                    if can_generalise
                    else REDACTION_PLACEHOLDER
                ),
            )


def _iter_identifiers(texts: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
    prefilter_matches = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    for text, is_candidate in zip(texts.to_pylist(), prefilter_matches):
        yield text, find_identifiers(text) if is_candidate else []


def _contains_identifiers(texts: pa.Array) -> pa.Array:
    return pa.array(
        [bool(identifiers) for _, identifiers in _iter_identifiers(texts)], pa.bool_()
    )


def _extract_entities_and_terms(policy: DisclosurePolicy, texts: pa.Array) -> pa.Array:
    scanned_texts = _iter_identifiers(texts)
    rows = [
        identifiers and [_PiiDocument(text, identifiers, policy).contents()]
        for text, identifiers in scanned_texts
    ]
    return pa.array(rows, pa.list_(_ENTITY_TERMS_TYPE))


def _iter_redaction_spans(
    policy: DisclosurePolicy, texts: pa.Array, terms: pa.Array
) -> Iterator[tuple[str, list]]:
    for (text, identifiers), risky_terms in zip(
        _iter_identifiers(texts), terms.to_pylist()
    ):
        term_spans = (
            _PiiDocument(text, identifiers, policy).term_spans(risky_terms)
            if risky_terms
            else []
        )
        yield text, sorted([*identifiers, *term_spans], key=lambda span: span.start)


def _find_redaction_spans(
    policy: DisclosurePolicy, texts: pa.Array, terms: pa.Array
) -> pa.Array:
    return pa.array(
        [spans for _, spans in _iter_redaction_spans(policy, texts, terms)],
        pa.list_(_SPAN_TYPE),
    )


def _redact_texts(
    policy: DisclosurePolicy, texts: pa.Array, terms: pa.Array
) -> pa.Array:
    def replace_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], span.replacement]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    return pa.array(
        [replace_spans(*row) for row in _iter_redaction_spans(policy, texts, terms)],
        pa.string(),
    )
