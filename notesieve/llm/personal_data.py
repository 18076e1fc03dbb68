"""Redact personal data and the terms that could disclose it (based on Sánchez and Batet, 2016).

A *protected entity* is a direct identifier or a caller-specified term. Redacting it is not enough if a
nearby term, such as a surname, occurs almost exclusively with it. In a corpus of ``n`` distinct texts, an
entity's information content is ``IC = log(n / n_entity)``, and its pointwise mutual information with a term is

    PMI = log(n * n_together / (n_entity * n_term))

The term's *disclosure* is ``PMI / IC``: 1 if it never occurs without the entity, 0 if they are independent.
Terms are alphanumeric sequences, compared in lowercase.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from notesieve.llm.blocks import blocks, to_list_array, lengths_to_offsets
from notesieve.llm.identifiers import Span, find_identifiers
from notesieve.llm.rows import join_findings, deduplicate_texts, select_keyed_texts
from notesieve.llm.word_cache import WordCache
from notesieve.operators.partitioning import salted_join, split_by_key_bitmap
from notesieve.sources.scratch import materialize_as_parquet

PROTECTED, REVEALING = "protected", "term"

_TERM = re.compile(r"[^\W_]+")
_BLOCK_BYTES = 1 << 20
_COUNTING_BLOCK_BYTES = 16 << 20

_MENTION_SCHEMA = pa.schema(
    {"key": pa.int64(), "entity": pa.int64(), "context": pa.list_(pa.int64())}
)
_SANITIZED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)


@dataclass(frozen=True)
class Policy:
    """Redaction settings: protected terms, thresholds and generalizations.

    A term is redacted if its disclosure of any entity is at least ``max_disclosure``. It *co-occurs* with an
    entity when it is within ``context_terms`` terms on either side, and a single text can be sufficient evidence.
    A pair is ignored as insignificant only if an independent pair with the same frequencies could co-occur in as
    many texts with probability above ``max_chance``, e.g. a rare word seen once next to an address that appears
    in a third of all texts.
    ``broader_terms`` maps a term to a more general replacement, which is used unless it must also be redacted.
    """

    max_disclosure: float = 0.9
    context_terms: int = 8
    max_chance: float = 0.05
    protected_terms: frozenset[str] = frozenset()
    broader_terms: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not 0 < self.max_chance <= 1:
            raise ValueError("max_chance must be over 0 and at most 1")
        for term in (
            *self.protected_terms,
            *self.broader_terms,
            *self.broader_terms.values(),
        ):
            if not _TERM.fullmatch(term) or term != term.lower():
                raise ValueError(f"{term!r} is not a single lower-case term")

    def generalizations(self, term: str) -> list[str]:
        """Return the term's generalizations, from most specific to most general."""
        path = [term]
        while (
            broader := self.broader_terms.get(path[-1])
        ) is not None and broader not in path:
            path.append(broader)
        return path[1:]


def sanitize(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each ``doc_id`` with its sanitized ``text`` and the ``spans`` replaced in the original.

    Spans are ``struct<kind, start, end>`` with code point offsets, ordered by kind and then start. The kinds are
    ``email``, ``ip``, ``card``, ``phone``, ``protected`` and, for a disclosive term, ``term``. Each span is replaced
    with a safe generalization if one exists, or with its kind in brackets otherwise. Disclosive terms are replaced
    everywhere, including in texts that do not mention the entity. Duplicate texts count once in the statistics,
    but every row is returned, regardless of its id. A null text is returned as an empty string.
    """
    texts = select_keyed_texts(docs)
    disclosive_terms = materialize_as_parquet(
        find_disclosive_terms(docs, policy).select("term").distinct(), "revealing-terms"
    )
    candidates, _ = split_by_key_bitmap(
        _terms_by_text(texts, policy), disclosive_terms, "term"
    )
    occurrences = salted_join(
        materialize_as_parquet(candidates, "suspect-terms"), disclosive_terms, "term"
    )
    terms_by_key = materialize_as_parquet(
        occurrences.groupBy("key").agg(F.collect_set("term").alias("revealing")),
        "revealed-texts",
    )

    def sanitize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            rows = (
                row | _sanitize_text(row["text"], set(row["revealing"] or ()), policy)
                for row in block.to_pylist()
            )
            yield pa.RecordBatch.from_pylist(list(rows), _SANITIZED_SCHEMA)

    return join_findings(texts, terms_by_key).mapInArrow(
        sanitize_batches, from_arrow_schema(_SANITIZED_SCHEMA)
    )


def find_disclosive_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return the (``term``, ``entity``) pairs that meet the policy's redaction thresholds, with their ``disclosure``.

    Terms and entities are 64-bit hashes, so no identifier is shuffled or stored as plain text.
    """
    texts, duplicate_stats = deduplicate_texts(docs)
    n_texts = duplicate_stats.count()

    def find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            mention_rows = [
                {"key": row["key"], **mention}
                for row in block.to_pylist()
                for mention in _extract_mentions(row["text"], policy)
            ]
            yield pa.RecordBatch.from_pylist(mention_rows, _MENTION_SCHEMA)

    mentions = materialize_as_parquet(
        texts.mapInArrow(find_mentions, from_arrow_schema(_MENTION_SCHEMA)),
        "entity-mentions",
    )
    pairs = mentions.select("key", "entity", F.explode("context").alias("term"))
    cooccurrences = materialize_as_parquet(
        pairs.groupBy("entity", "term").agg(
            F.count_distinct("key").alias("n_together")
        ),
        "co-occurrences",
    )
    entity_counts = mentions.groupBy("entity").agg(
        F.count_distinct("key").alias("n_entity")
    )
    partial_counts, _ = split_by_key_bitmap(
        texts.mapInArrow(_count_terms, "term long, n_term long"), cooccurrences, "term"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))

    pair_stats = salted_join(
        materialize_as_parquet(
            salted_join(cooccurrences, term_counts, "term"), "term-counts"
        ),
        entity_counts,
        "entity",
    )
    information_content = F.log(n_texts / F.col("n_entity"))
    disclosure = F.try_divide(
        information_content + F.log(F.col("n_together") / F.col("n_term")),
        information_content,
    )
    is_significant = _cooccurrence_significance(n_texts) >= -math.log(policy.max_chance)
    disclosive_pairs = pair_stats.where(
        (disclosure >= policy.max_disclosure) & is_significant
    )
    return disclosive_pairs.select("term", "entity", disclosure.alias("disclosure"))


def _cooccurrence_significance(n_texts: int) -> Column:
    """Return the negative log of the Chernoff bound on the probability of at least ``n_together`` co-occurrences."""
    observed = F.col("n_together")
    n_without_entity = F.col("n_term") - F.col("n_together")
    expected = F.col("n_term") * (F.col("n_entity") / n_texts)
    without_entity_score = n_without_entity * F.log(
        F.try_divide(n_without_entity, F.col("n_term") - expected)
    )
    return F.when(
        observed > expected,
        observed * F.log(observed / expected) + F.zeroifnull(without_entity_score),
    ).otherwise(0)


def term_hashes(terms: Iterable[str]) -> np.ndarray:
    """Hash lowercased terms to the 64-bit keys used for counting."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, map(str.lower, terms))), np.uint64
    ).view(np.int64)


class TermExtractor:
    """Extracts the hashes of each text's distinct terms and of their generalizations under a policy."""

    def __init__(self, policy: Policy = Policy()):
        boundaries = np.zeros((256, 256), bool)
        boundaries[:, [byte for byte in range(0x80) if not chr(byte).isalnum()]] = True
        self._policy, self._cache = policy, WordCache(
            boundaries, self._hash_words, pa.int64()
        )

    def distinct_terms(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct term hashes of each text in ascending order."""
        hash_lists = self._cache.encode(texts)
        hashes = hash_lists.values.to_numpy().copy()
        offsets = hash_lists.offsets.to_numpy()
        for start, stop in pairwise(offsets):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        first_indices = np.flatnonzero(is_first[:-1])
        return to_list_array(
            hashes[first_indices], np.searchsorted(first_indices, offsets)
        )

    def _hash_words(self, words: pa.Array) -> pa.ListArray:
        terms = list(map(_TERM.findall, words.to_numpy(zero_copy_only=False)))
        if self._policy.broader_terms:
            for word_terms in terms:
                word_terms += [
                    broader
                    for term in word_terms
                    for broader in self._policy.generalizations(term.lower())
                ]
        return to_list_array(
            term_hashes(chain.from_iterable(terms)),
            lengths_to_offsets(list(map(len, terms))),
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies per block, so each task emits only a few rows for a common term."""
    extractor = TermExtractor()
    for block in blocks(batches, _COUNTING_BLOCK_BYTES):
        hash_arrays = [
            extractor.distinct_terms(sub_block["text"]).values.to_numpy()
            for sub_block in blocks([block])
        ]
        terms, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
        yield pa.record_batch({"term": terms, "n_term": counts})


def _terms_by_text(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return a (``key``, ``term``) row for each distinct term in a text, including the policy's generalizations."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = TermExtractor(policy)
        for block in blocks(batches):
            yield pa.record_batch(
                {"key": block["key"], "terms": extractor.distinct_terms(block["text"])}
            )

    term_lists = texts.select("key", "text").mapInArrow(
        extract_terms, "key long, terms array<long>"
    )
    return term_lists.select("key", F.explode("terms").alias("term"))


def _find_entities(text: str, policy: Policy) -> list[Span]:
    spans = find_identifiers(text)
    if policy.protected_terms:
        terms = (
            Span(PROTECTED, *match.span(), match[0].lower())
            for match in _TERM.finditer(text)
        )
        spans += [term for term in terms if term.value in policy.protected_terms]
    return spans


def _find_non_entity_terms(text: str, entities: list[Span]) -> list[re.Match]:
    """Return the terms that do not overlap any entity span."""
    entity_mask = bytearray(len(text))
    for _, start, end, _ in entities:
        entity_mask[start:end] = b"\1" * (end - start)
    return [
        match
        for match in _TERM.finditer(text)
        if entity_mask.find(1, *match.span()) < 0
    ]


def _extract_mentions(text: str, policy: Policy) -> Iterator[dict]:
    """Yield the hash of each entity in a text with the term hashes in its context window."""
    if entities := _find_entities(text, policy):
        terms = _find_non_entity_terms(text, entities)
        starts = [term.start() for term in terms]
        hashes = term_hashes(term[0] for term in terms)
        for span, entity_hash in zip(
            entities, term_hashes(f"{span.kind}:{span.value}" for span in entities)
        ):
            context_start = max(
                bisect_left(starts, span.start) - policy.context_terms, 0
            )
            yield {
                "entity": entity_hash,
                "context": hashes[
                    context_start : bisect_right(starts, span.start)
                    + policy.context_terms
                ],
            }


def _sanitize_text(text: str, disclosive_hashes: set[int], policy: Policy) -> dict:
    spans = _find_entities(text, policy)
    if disclosive_hashes:
        terms = _find_non_entity_terms(text, spans)
        hashed_terms = zip(terms, term_hashes(term[0] for term in terms).tolist())
        spans += [
            Span(REVEALING, *term.span(), term[0].lower())
            for term, term_hash in hashed_terms
            if term_hash in disclosive_hashes
        ]

    def get_replacement(span: Span) -> str:
        for broader in (
            policy.generalizations(span.value)
            if span.kind in (PROTECTED, REVEALING)
            else ()
        ):
            if (
                broader not in policy.protected_terms
                and term_hashes([broader])[0] not in disclosive_hashes
            ):
                return broader
        return f"[{span.kind.upper()}]"

    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], get_replacement(span)]
        cursor = max(cursor, span.end)
    return {
        "text": "".join(parts) + text[cursor:],
        "spans": [span[:3] for span in spans],
    }
