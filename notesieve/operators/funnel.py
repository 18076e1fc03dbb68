"""Counts of the notes remaining after each step of the funnel."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.functions.expressions import evaluate_once, safe_divide, sum_if
from notesieve.functions.sentences import PLAIN, Splitter
from notesieve.lexicon import Keywords, Lexicon
from notesieve.models.interfaces import Classifier
from notesieve.operators.documents import prepare_documents
from notesieve.operators.examples import get_labelled_examples
from notesieve.operators.instances import find_matching_sentences
from notesieve.operators.scoring import classify_contexts
from notesieve.operators.sentences import explode_notes_and_sentences
from notesieve.sources.frames import create_small_dataframe
from notesieve.sources.scratch import materialize

# A note's depth is the index in STEPS of the last step it passes.
STEPS = ("all", "keyword", "regex", "instance")
ALL, KEYWORD, REGEX, INSTANCE = range(len(STEPS))

_SAMPLE_SEED = 1


def with_filter_depth(
    notes: DataFrame, keywords: Keywords, lexicon: Lexicon
) -> DataFrame:
    """Prepare notes and add ``depth``, the last filter passed. Regex rules run only on keyword matches."""
    depth = F.when(
        keywords.hit(), F.when(lexicon.matches(), REGEX).otherwise(KEYWORD)
    ).otherwise(ALL)
    return prepare_documents(notes).withColumn("depth", evaluate_once(depth))


def funnel_counts(
    notes: DataFrame, keywords: Keywords, lexicon: Lexicon, splitter: Splitter = PLAIN
) -> DataFrame:
    """Compute the remaining notes and patients and the note pass rate for each step, in a single scan."""
    depth = F.col("depth")
    documents = with_filter_depth(
        notes.select("doc_id", "patient_id", "text"), keywords, lexicon
    )
    parts = explode_notes_and_sentences(
        documents.withColumn("text", F.when(depth == REGEX, F.col("text"))), splitter
    )
    part_depth = F.when((F.col("part") > 0) & lexicon.matches(), INSTANCE).otherwise(
        depth
    )
    per_note = (
        parts.withColumn("depth", part_depth)
        .groupBy("doc_id", "patient_id")
        .agg(F.max(depth).alias("depth"))
    )
    per_patient = per_note.groupBy("patient_id").agg(
        _count_remaining_per_step(STEPS).alias("n")
    )
    has_patient_id = F.col("patient_id").isNotNull()
    totals = per_patient.agg(
        F.array(*(F.zeroifnull(F.sum(F.col("n")[i])) for i in range(len(STEPS)))).alias(
            "notes"
        ),
        F.array(
            *(
                F.count_if(has_patient_id & (F.col("n")[i] > 0))
                for i in range(len(STEPS))
            )
        ).alias("patients"),
    )
    return _explode_steps(
        totals,
        STEPS,
        n_notes=lambda i: F.col("notes")[i],
        n_patients=lambda i: F.col("patients")[i],
        share_kept=lambda i: safe_divide(F.col("notes")[i], F.get("notes", i - 1)),
    )


def estimate_funnel(
    notes: DataFrame, keywords: Keywords, lexicon: Lexicon, sampling_factor: int = 10
) -> DataFrame:
    """Estimate how many notes pass the two filters from a 1-in-``sampling_factor`` sample.

    Notes are sampled by a hash of their id, so the sample is deterministic and duplicate rows do not
    increase a note's chance of selection.
    """
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", F.lit(_SAMPLE_SEED)), F.lit(sampling_factor)) == 0
    )
    sampled = with_filter_depth(
        notes.select("doc_id", "text").filter(is_sampled), keywords, lexicon
    )
    steps = STEPS[:INSTANCE]
    totals = (
        sampled.select("doc_id", "depth")
        .distinct()
        .agg(_count_remaining_per_step(steps).alias("n"))
    )
    return _explode_steps(
        totals,
        steps,
        n_sampled=lambda i: F.col("n")[i],
        est_notes=lambda i: F.col("n")[i] * sampling_factor,
    )


def validate_funnel(
    examples: DataFrame,
    keywords: Keywords,
    lexicon: Lexicon,
    model: Classifier,
    splitter: Splitter = PLAIN,
) -> DataFrame:
    """Count each class's labelled examples remaining after each step, with end-to-end recall and precision."""
    depth = F.col("depth")
    class_name = F.col("class_name")
    labelled = get_labelled_examples(examples.select("example_id", "label", "text"))
    documents = materialize(with_filter_depth(labelled, keywords, lexicon))
    passed = documents.filter(depth == REGEX).select("example_id", "text")
    extracted = passed.join(
        find_matching_sentences(passed, lexicon, splitter), "example_id", "left_semi"
    )
    predictions = classify_contexts(extracted, model).select("example_id", "prediction")
    outcomes = (
        documents.join(predictions, "example_id", "left")
        .groupBy("label", "depth", "prediction")
        .count()
    )
    # Add a zero-count placeholder so every class gets a row even if there are no examples.
    outcomes = outcomes.unionByName(
        create_small_dataframe(examples.sparkSession, [(0,)], "count long"),
        allowMissingColumns=True,
    )

    is_actual = F.col("label") == class_name
    is_predicted = F.col("prediction") == class_name
    conditions = {
        "n_labelled": is_actual,
        "n_keyword": is_actual & (depth >= KEYWORD),
        "n_regex": is_actual & (depth >= REGEX),
        "n_extracted": is_actual & F.col("prediction").isNotNull(),
        "n_correct": is_actual & is_predicted,
        "n_predicted": is_predicted,
    }
    by_class = outcomes.withColumn(
        "class_name", F.explode(F.lit(list(CLASSES)))
    ).groupBy("class_name")
    counts = by_class.agg(
        *(
            sum_if(condition, "count").alias(name)
            for name, condition in conditions.items()
        )
    )
    rates = {
        "recall": safe_divide("n_correct", "n_labelled"),
        "precision": safe_divide("n_correct", "n_predicted"),
    }
    return counts.withColumns(rates)


def _count_remaining_per_step(steps: Sequence[str]) -> Column:
    return F.array(*(F.count_if(F.col("depth") >= i) for i in range(len(steps))))


def _explode_steps(
    totals: DataFrame, steps: Sequence[str], **metric_fns: Callable[[Column], Column]
) -> DataFrame:
    exploded = totals.select(
        "*", F.posexplode(F.lit(list(steps))).alias("place", "step")
    )
    return exploded.select(
        "step",
        *(
            metric_fn(F.col("place")).alias(name)
            for name, metric_fn in metric_fns.items()
        ),
    )
