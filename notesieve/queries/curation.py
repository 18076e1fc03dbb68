"""Reports for maintaining the lexicon and search keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notesieve.models import word_vectors
from notesieve.operators import curation, variants
from notesieve.queries.study import Study
from notesieve.sources import rules


def load_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each line of the draft lexicon with its validation error, if any."""
    return rules.load_rules(spark, Study(spark, sf_dir).path("lexicon_draft"))


def lexicon_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find notes whose matches would change under the draft lexicon."""
    study = Study(spark, sf_dir)
    draft = rules.compile_lexicon(load_rules(spark, sf_dir))
    return curation.lexicon_change_impact(study.notes(), study.lexicon(), draft)


def rule_hit_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-rule match statistics to identify unused rules and notes matched by only one rule."""
    study = Study(spark, sf_dir)
    return curation.rule_hit_stats(study.notes(), study.lexicon())


def rule_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of rules with overlapping match spans."""
    study = Study(spark, sf_dir)
    return curation.rule_overlap(study.notes(), study.lexicon())


def rule_label_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often the contexts matched by each rule are hand-labelled as irrelevant."""
    study = Study(spark, sf_dir)
    return curation.rule_label_precision(study.table("train_examples"), study.lexicon())


def term_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matches, notes and patients for each spelling matched by the lexicon."""
    study = Study(spark, sf_dir)
    return curation.term_frequencies(study.notes("patient_id"), study.lexicon())


def monthly_rule_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly share of notes that mention each term or brand."""
    study = Study(spark, sf_dir)
    return curation.monthly_rule_trend(study.notes("note_time"), study.lexicon())


def approx_patients_per_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each term or brand, per year and overall."""
    study = Study(spark, sf_dir)
    return curation.patients_per_rule(
        study.notes("patient_id", "note_time"), study.lexicon()
    )


def keyword_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the notes retrieved by each keyword and how many of them also match the lexicon."""
    study = Study(spark, sf_dir)
    return curation.keyword_yield(
        study.notes(), study.table("search_terms"), study.lexicon()
    )


def prefilter_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find notes that match the lexicon but are dropped by the keyword prefilter."""
    study = Study(spark, sf_dir)
    return curation.find_prefilter_misses(
        study.notes(), study.keywords(), study.lexicon()
    )


def sentence_split_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find notes and rules with a match that passes the filter but crosses a sentence boundary."""
    study = Study(spark, sf_dir)
    return curation.find_matches_lost_to_splitting(study.notes(), study.lexicon())


def context_word_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find words that co-occur with mentions, as candidates for new keywords and rules."""
    study = Study(spark, sf_dir)
    return curation.context_word_lift(study.notes(), study.lexicon())


def spelling_variant_expansion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find misspellings of lexicon words in the notes."""
    study = Study(spark, sf_dir)
    return variants.find_spelling_variants(study.notes(), study.lexicon())


def similar_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find words used in similar contexts to lexicon terms, to discover new brands and spellings."""
    study = Study(spark, sf_dir)
    return word_vectors.find_similar_terms(study.notes(), study.lexicon())
