"""Access to the tables in a study directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from notesieve.lexicon import Keywords, Lexicon
from notesieve.models.vocabulary import VocabularyModel
from notesieve.operators.instances import extract_contexts_stateless, extract_contexts
from notesieve.operators.scoring import classify_contexts
from notesieve.sources import schemas
from notesieve.sources.rules import read_keywords, read_lexicon
from notesieve.sources.tables import read_table, read_texts

TABLES = {
    "notes": schemas.NOTES,
    "note_edits": schemas.NOTE_EDITS,
    "cohort": schemas.COHORT,
    "patients": schemas.PATIENTS,
    "search_terms": schemas.SEARCH_TERMS,
    "lexicon_rules": schemas.LEXICON_RULES,
    "lexicon_draft": schemas.LINES,
    "batch_log": schemas.LEDGER,
    "train_examples": schemas.TRAIN_EXAMPLES,
    "model_vocab": schemas.MODEL_VOCAB,
    "model_configs": schemas.MODEL_CONFIGS,
    "model_outputs": schemas.MODEL_OUTPUTS,
}


@dataclass(frozen=True)
class Study:
    """A directory with one Parquet file or subdirectory for each table in :data:`TABLES`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Return a glob for the table, since a streaming source does not accept a single file path."""
        return f"{self.folder}/{{{name}.parquet}}"

    def table(self, name: str) -> DataFrame:
        """Read a table with its schema."""
        return read_table(self.spark, self.path(name), TABLES[name])

    def notes(self, *columns: str) -> DataFrame:
        """Read the notes' ``doc_id``, the given columns and ``text``, prepared for expensive text processing."""
        return read_texts(
            self.spark,
            self.path("notes"),
            schemas.project_schema(schemas.NOTES, "doc_id", *columns, "text"),
        )

    def keywords(self) -> Keywords:
        """Load the search keywords for step 1."""
        return read_keywords(self.spark, self.path("search_terms"))

    def lexicon(self) -> Lexicon:
        """Load the active lexicon."""
        return read_lexicon(self.spark, self.path("lexicon_rules"))

    def model(self) -> VocabularyModel:
        """Load the model that serves as the study's tokenizer, classifier and encoder."""
        return VocabularyModel(self.table("model_vocab"))

    def contexts(self, *columns: str) -> DataFrame:
        """Extract each instance's context, with the given note columns."""
        return extract_contexts(self.notes(*columns), self.lexicon())

    def labelled_instances(self, *columns: str) -> DataFrame:
        """Return each instance's logits and prediction, with the given note columns."""
        return classify_contexts(
            extract_contexts_stateless(self.notes(*columns), self.lexicon()),
            self.model(),
        )
