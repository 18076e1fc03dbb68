"""Step 3: extract sentences that mention a term, with their surrounding context.

An instance is a sentence with one or more rule matches. Its context is that sentence plus its
neighbours, truncated at the note boundaries. Extraction runs map-side, in time roughly linear in
the note's length. Columns of ``notes`` other than ``text``, such as ``patient_id``, are passed
through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.functions.expressions import evaluate_once
from notesieve.functions.sentences import PLAIN, Splitter
from notesieve.functions.text import delete_carriage_returns
from notesieve.lexicon import Lexicon
from notesieve.operators.documents import get_passthrough_columns, prefilter_by_lexicon
from notesieve.operators.sentences import explode_sentences


@dataclass(frozen=True)
class ContextConfig:
    """The sentence splitter and the number of context sentences before and after a match."""

    before: int = 1
    after: int = 1
    splitter: Splitter = PLAIN

    def __post_init__(self) -> None:
        if self.before < 0 or self.after < 0:
            raise ValueError("a context cannot take a negative number of sentences")

    @property
    def distances(self) -> range:
        """Offsets of the context sentences relative to the matching sentence, in reading order."""
        return range(-self.before, self.after + 1)


DEFAULT_CONTEXT_CONFIG = ContextConfig()


def instance_id(sent_num: Column | str = "sent_num") -> Column:
    """Build the instance key, formatted as ``<doc_id>_<sent_num>``."""
    return F.concat_ws("_", "doc_id", sent_num).alias("instance_id")


def extract_instances(
    notes: DataFrame, lexicon: Lexicon, config: ContextConfig = DEFAULT_CONTEXT_CONFIG
) -> DataFrame:
    """Return one row per instance, with its first span, sorted distinct terms and context ``text``."""
    return extract_instances_stateless(notes, lexicon, config).distinct()


def extract_instances_stateless(
    notes: DataFrame, lexicon: Lexicon, config: ContextConfig = DEFAULT_CONTEXT_CONFIG
) -> DataFrame:
    """Like :func:`extract_instances`, but without deduplication. Stateless, so suitable for streaming."""
    first_span = _first_span()
    terms = F.transform("matches.matched_text", lambda match: F.trim(match))
    sentences = find_matching_sentences(
        notes, lexicon, config.splitter, positions=True, neighbours=config.distances
    )
    return sentences.withColumn("matches", evaluate_once(lexicon.find())).select(
        instance_id(),
        *get_passthrough_columns(notes),
        "sent_num",
        (F.col("sent_begin") + first_span["span_start"]).alias("span_start"),
        (F.col("sent_begin") + first_span["span_end"]).alias("span_end"),
        F.array_join(F.sort_array(F.array_distinct(terms)), " ").alias("term"),
        _concat_sentences("context").alias("text"),
    )


def extract_contexts(
    notes: DataFrame, lexicon: Lexicon, config: ContextConfig = DEFAULT_CONTEXT_CONFIG
) -> DataFrame:
    """Return one row per instance with ``sent_num`` and context ``text``, avoiding the cost of locating terms."""
    return extract_contexts_stateless(notes, lexicon, config).distinct()


def extract_contexts_stateless(
    notes: DataFrame, lexicon: Lexicon, config: ContextConfig = DEFAULT_CONTEXT_CONFIG
) -> DataFrame:
    """Like :func:`extract_contexts`, but without deduplication. Stateless, so suitable for streaming."""
    sentences = find_matching_sentences(
        notes, lexicon, config.splitter, neighbours=config.distances
    )
    return sentences.select(
        *get_passthrough_columns(notes),
        "sent_num",
        _concat_sentences("context").alias("text"),
    )


def extract_term_positions(
    notes: DataFrame, lexicon: Lexicon, config: ContextConfig = DEFAULT_CONTEXT_CONFIG
) -> DataFrame:
    """Like :func:`extract_contexts_stateless`, plus the ``term_position`` of the first match within ``text``."""
    sentences = find_matching_sentences(
        notes, lexicon, config.splitter, neighbours=config.distances
    )
    prefix = F.left("text", F.array_min(lexicon.find()["span_start"]))
    return sentences.select(
        *get_passthrough_columns(notes),
        "sent_num",
        _concat_sentences("context").alias("text"),
        F.length(_concat_sentences(F.slice("context", 1, config.before), prefix)).alias(
            "term_position"
        ),
    )


def context_window(
    notes: DataFrame, lexicon: Lexicon, config: ContextConfig = DEFAULT_CONTEXT_CONFIG
) -> DataFrame:
    """Return one row per instance and context sentence, with a 1-based ``reading_order``."""
    sentences = find_matching_sentences(
        notes.select("doc_id", "text"),
        lexicon,
        config.splitter,
        neighbours=config.distances,
    )
    exploded = sentences.select(
        "doc_id",
        F.col("sent_num").alias("matched_sent"),
        F.posexplode_outer("context").alias("place", "sentence"),
    )
    window_start = F.col("matched_sent") - config.before
    sent_num = window_start + F.col("place")
    context_rows = exploded.filter(F.col("sentence").isNotNull()).select(
        instance_id("matched_sent"),
        "doc_id",
        "matched_sent",
        sent_num.alias("sent_num"),
        (sent_num - F.greatest(window_start, F.lit(0)) + 1).alias("reading_order"),
        delete_carriage_returns("sentence").alias("sentence"),
    )
    return context_rows.distinct()


def find_matching_sentences(
    notes: DataFrame,
    lexicon: Lexicon,
    splitter: Splitter = PLAIN,
    positions: bool = False,
    neighbours: Sequence[int] = (),
) -> DataFrame:
    """Return the :func:`explode_sentences` rows that match any rule. Duplicate notes produce duplicate rows."""
    return explode_sentences(
        prefilter_by_lexicon(notes, lexicon), splitter, positions, neighbours
    ).filter(lexicon.matches())


def _first_span() -> Column:
    return F.array_min(F.arrays_zip("matches.span_start", "matches.span_end"))


def _concat_sentences(*sentences: Column | str) -> Column:
    return delete_carriage_returns(F.concat_ws(" ", *sentences))
