"""Schemas for job input and output tables."""

from __future__ import annotations

from collections.abc import Sequence

from notesieve.classes import CLASSES, class_column

NOTES = (
    "doc_id bigint, patient_id bigint, template_type string,"
    " note_time timestamp_ntz, loaded_at timestamp_ntz, text string"
)
NOTE_TEXTS = "doc_id bigint, text string"
NOTE_EDITS = "edit_id bigint, doc_id bigint, edited_at timestamp_ntz, text string"
COHORT = "doc_id bigint, row_id bigint"
PATIENTS = "patient_id bigint, birth_year int, sex string"

SEARCH_TERMS = "term_id bigint, keyword string"
LEXICON_RULES = "rule_id bigint, pattern string, category string"
LINES = "line_no bigint, line_text string"

TRAIN_EXAMPLES = "example_id bigint, doc_id bigint, text string, term string, template_type string, label string"
MODEL_VOCAB = (
    "token_id bigint, token string, weights array<double>, embedding array<double>"
)
MODEL_OUTPUTS = "example_id bigint, model_id bigint, logits array<double>"
MODEL_CONFIGS = (
    "model_id bigint, model_name string, feature_set string,"
    " problem_type string, function_to_apply string, class_labels array<string>"
)

LEDGER = "stage string, range_start bigint, range_end bigint"
CANDIDATES = "doc_id bigint, row_id bigint, range_start bigint"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, names: Sequence[str]):
        super().__init__(f"{table} lacks the columns {', '.join(names)}")


def predictions(labels: Sequence[str] = CLASSES) -> str:
    """Return the predictions schema: one row per classified instance, without its context text."""
    probability_fields = ", ".join(
        f"{class_column('prob', label)} double" for label in labels
    )
    return (
        "instance_id string, doc_id bigint, span_start int, span_end int, term string,"
        f" prediction string, {probability_fields}"
    )


def project_schema(schema: str, *names: str) -> str:
    """Project one of this module's DDL schemas onto the named columns, in the order given."""
    column_types = dict(column.split(" ", 1) for column in schema.split(", "))
    return ", ".join(f"{name} {column_types[name]}" for name in names)
