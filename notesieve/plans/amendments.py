"""Incrementally update a predictions table after note updates, inserts and deletes, or lexicon changes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.lexicon import Lexicon
from notesieve.models.interfaces import Classifier
from notesieve.models.saved import Model, load_classifier
from notesieve.operators.documents import prefilter_by_lexicon
from notesieve.operators.edits import get_unapplied_edits
from notesieve.operators.instances import (
    DEFAULT_CONTEXT_CONFIG,
    ContextConfig,
    extract_instances_stateless,
)
from notesieve.operators.scoring import output_labels, predict
from notesieve.sources import schemas
from notesieve.sources.frames import spread
from notesieve.sources.rules import read_lexicon
from notesieve.sources.scratch import materialize
from notesieve.sources.tables import Location, read_table, read_texts
from notesieve.sources.versioned import DELETED, VersionedTable

log = logging.getLogger(__name__)

_APPLIED_EDITS_SCHEMA = "doc_id bigint, edited_at timestamp_ntz, edit_id bigint"


def apply_edits(
    spark: SparkSession,
    edits: Location,
    lexicon: str,
    model: Model,
    output: str,
    shape: ContextConfig = DEFAULT_CONTEXT_CONFIG,
) -> DataFrame:
    """Rescore edited notes and replace their rows in a table written by ``classify_notes``.

    Each edited note's version is tracked alongside the table, so duplicate and stale edits
    are ignored. Rebuilding the table resets the tracked versions.
    """
    classifier = load_classifier(spark, model)
    predictions = _open_predictions_table(spark, output, classifier, "sent_num int")
    applied = VersionedTable(
        spark,
        f"{predictions.path}/_edits/{predictions.generation()}",
        _APPLIED_EDITS_SCHEMA,
    )
    pending = materialize(
        get_unapplied_edits(
            read_table(spark, edits, schemas.NOTE_EDITS), applied.read()
        )
    )
    n_notes = pending.count()
    log.info("%d notes have a new version", n_notes)
    if n_notes:
        instances = extract_instances_stateless(
            spread(pending.select("doc_id", "text")),
            read_lexicon(spark, lexicon),
            shape,
        )
        tombstones = pending.select("doc_id", F.lit(True).alias(DELETED))
        predictions.merge(
            predict(instances, classifier).unionByName(
                tombstones, allowMissingColumns=True
            ),
            "doc_id",
        )
        applied.merge(pending, "doc_id")
    return predictions.read()


def adopt_lexicon(
    spark: SparkSession,
    notes: Location,
    old_lexicon: str,
    lexicon: str,
    model: Model,
    output: str,
    shape: ContextConfig = DEFAULT_CONTEXT_CONFIG,
) -> DataFrame:
    """Migrate a table written by ``classify_notes`` from an old lexicon to a new one.

    Only notes that may match an added or removed pattern are reprocessed, and only new instances are scored.
    Instances that no longer match any rule are deleted. ``change`` records each row's last change:
    ``added``, ``updated`` (its term changed) or ``kept``. The job is idempotent: a rerun writes nothing.
    """
    old = read_lexicon(spark, old_lexicon)
    new = read_lexicon(spark, lexicon)
    classifier = load_classifier(spark, model)
    table = _open_predictions_table(
        spark, output, classifier, "sent_num int, change string"
    )
    changed_patterns = {rule.pattern for rule in old.rules} ^ {
        rule.pattern for rule in new.rules
    }
    lexicon_diff = Lexicon(
        (i, pattern, "changed") for i, pattern in enumerate(sorted(changed_patterns))
    )
    affected = materialize(
        prefilter_by_lexicon(
            read_texts(spark, notes, schemas.NOTE_TEXTS), lexicon_diff
        ).distinct()
    )
    extracted = materialize(extract_instances_stateless(spread(affected), new, shape))
    stored = materialize(table.read().join(affected, "doc_id", "left_semi"))

    mention_cols = ["span_start", "span_end", "term"]
    matched = stored.join(
        extracted.select("instance_id", F.struct(*mention_cols).alias("now")),
        "instance_id",
    )
    updated = (
        matched.filter(F.col("now") != F.struct(*mention_cols))
        .withColumn(
            "change",
            F.when(F.col("now.term") != F.col("term"), "updated").otherwise(
                F.col("change")
            ),
        )
        .withColumns({name: F.col("now")[name] for name in mention_cols})
    )
    added = predict(
        extracted.join(stored, "instance_id", "left_anti"), classifier
    ).withColumn("change", F.lit("added"))
    tombstones = stored.join(extracted, "instance_id", "left_anti").select(
        "instance_id", F.lit(True).alias(DELETED)
    )
    changes = materialize(
        added.unionByName(updated.drop("now")).unionByName(
            tombstones, allowMissingColumns=True
        )
    )
    if not changes.isEmpty():
        table.merge(changes, "instance_id")
    return table.read().fillna({"change": "kept"})


def _open_predictions_table(
    spark: SparkSession, output: str, classifier: Classifier, extra_schema: str
) -> VersionedTable:
    table = VersionedTable(
        spark,
        output,
        f"{schemas.predictions(output_labels(classifier))}, {extra_schema}",
    )
    if not table.exists():
        raise FileNotFoundError(
            f"there is no predictions table at {output} to bring up to date"
        )
    return table
