"""Queries that filter notes, split sentences and extract mentions and instances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notesieve.functions.sentences import CLINICAL
from notesieve.operators import cohort, documents, instances, mentions, sentences
from notesieve.queries.study import Study
from notesieve.sources.e_cigarette import e_cigarette_lexicon


def distinct_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and lowercase the notes. All reported offsets refer to this text."""
    return documents.distinct_documents(Study(spark, sf_dir).notes())


def join_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each cohort row to its note's lowercased text."""
    study = Study(spark, sf_dir)
    return cohort.listed_texts(study.table("cohort"), study.notes())


def keyword_prefilter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document and patient ids of notes matching any keyword."""
    study = Study(spark, sf_dir)
    return (
        documents.keyword_prefilter(study.notes("patient_id"), study.keywords())
        .drop("text")
        .distinct()
    )


def regex_filter_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document and patient ids of notes matching any rule, regardless of cohort membership."""
    study = Study(spark, sf_dir)
    return (
        documents.regex_filter_documents(study.notes("patient_id"), study.lexicon())
        .drop("text")
        .distinct()
    )


def split_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each note into numbered sentences with their offsets."""
    return sentences.split_sentences(Study(spark, sf_dir).notes())


def split_sentences_clinical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split notes into sentences without breaking at decimals or clinical abbreviations."""
    return sentences.split_sentences(Study(spark, sf_dir).notes(), CLINICAL)


def match_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all matches of every rule in each note's full text."""
    study = Study(spark, sf_dir)
    return documents.match_documents(study.notes(), study.lexicon())


def match_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each mention with its sentence number, rule, category and span."""
    study = Study(spark, sf_dir)
    return mentions.match_sentences(study.notes(), study.lexicon())


def annotate_notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annotate each note with its sentences and matches as nested arrays."""
    study = Study(spark, sf_dir)
    return mentions.annotate(study.notes(), study.lexicon())


def context_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each matching sentence and its neighbours, one row per sentence in document order."""
    study = Study(spark, sf_dir)
    return instances.context_window(study.notes(), study.lexicon())


def extract_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run step 3: extract each sentence that mentions a term, with its span, terms and context."""
    study = Study(spark, sf_dir)
    return instances.extract_instances(study.notes(), study.lexicon())


def e_cigarette_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run step 3 with the bundled e-cigarette lexicon and the clinical sentence splitter."""
    context_config = instances.ContextConfig(splitter=CLINICAL)
    return instances.extract_instances(
        Study(spark, sf_dir).notes(), e_cigarette_lexicon(), context_config
    )


def instance_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate mentions to get the first span of each instance."""
    return mentions.instance_spans(match_sentences(spark, sf_dir))


def instance_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate mentions to get the distinct terms of each instance."""
    return mentions.instance_terms(match_sentences(spark, sf_dir))


def instance_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each instance's sentence rows into its context text."""
    return mentions.instance_text(context_window(spark, sf_dir))
