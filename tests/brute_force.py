"""Pure-Python reference implementation of the note-processing funnel, used to verify the Spark results."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

from notesieve.classes import CLASSES

SENTENCE_PATTERN = re.compile(r"[^.!?\s][^.!?\n]*[.!?]*", re.ASCII)
WORD = re.compile(r"[^\W_]+")
DEFINITE = ("Active-User", "Former-User", "Non-User")


class Sentence(NamedTuple):
    number: int
    begin: int
    end: int
    text: str


class KeywordMatch(NamedTuple):
    rule_id: int
    category: str
    start: int
    end: int
    text: str


class Instance(NamedTuple):
    note: SimpleNamespace
    own: Sentence
    window: list[Sentence]
    matches: list[KeywordMatch]
    text: str
    logits: list[float]

    @property
    def key(self) -> tuple[int, int]:
        return self.note.doc_id, self.own.number

    @property
    def id(self) -> str:
        return f"{self.note.doc_id}_{self.own.number}"

    @property
    def span(self) -> tuple[int, int]:
        return min((match.start, match.end) for match in self.matches)

    @property
    def term(self) -> str:
        return " ".join(sorted({match.text.strip(" ") for match in self.matches}))

    @property
    def prediction(self) -> str:
        return CLASSES[self.logits.index(max(self.logits))]

    @property
    def prediction_row(self) -> tuple:
        return (
            self.id,
            self.note.doc_id,
            *self.span,
            self.term,
            self.prediction,
            *softmax(self.logits),
        )


def compile_java_regex(pattern: str) -> re.Pattern:
    """Compile a regex using Java semantics for the whitespace and horizontal whitespace character classes."""
    return re.compile(pattern.replace(r"\s", r"(?a:\s)").replace(r"\h", r"[ \t\xa0]"))


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def sentences(text: str | None) -> list[Sentence]:
    matches = SENTENCE_PATTERN.finditer((text or "").lower())
    return [
        Sentence(number, match.start(), match.end() - 1, match[0])
        for number, match in enumerate(matches)
    ]


def softmax(logits: list[float]) -> list[float]:
    weights = [math.exp(logit - max(logits)) for logit in logits]
    return [weight / sum(weights) for weight in weights]


def range_start(row_id: int) -> int:
    return 1 + 10_000 * ((row_id - 1) // 10_000)


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def count_distinct_patients(notes: Iterable[SimpleNamespace]) -> int:
    return len({note.patient_id for note in notes} - {None})


class ReferenceStudy:
    """A study's tables loaded as Python objects, with methods to compute expected results."""

    def __init__(self, folder: str):
        self.folder = folder

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def rows(
        self, table_name: str, dedup_key: str | None = None
    ) -> list[SimpleNamespace]:
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(self.path(table_name)).to_pylist()
        ]
        return (
            list({getattr(row, dedup_key): row for row in rows}.values())
            if dedup_key
            else rows
        )

    @cached_property
    def notes(self) -> list[SimpleNamespace]:
        """Deduplicated notes, each with its full-text regex ``matches`` and matching search-term ``phrases``."""
        phrases = {
            " ".join(words(term.keyword)) for term in self.rows("search_terms")
        } - {""}
        notes = self.rows("notes", "doc_id")
        for note in notes:
            padded_text = f" {' '.join(words(note.text))} "
            note.phrases = {
                phrase for phrase in phrases if f" {phrase} " in padded_text
            }
            note.matches = self.find(note.text)
        return notes

    @cached_property
    def rules(self) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**vars(rule), regex=compile_java_regex(rule.pattern))
            for rule in self.rows("lexicon_rules")
        ]

    @cached_property
    def vocabulary(self) -> dict[str, SimpleNamespace]:
        return {entry.token: entry for entry in self.rows("model_vocab")}

    @cached_property
    def instances(self) -> list[Instance]:
        return [instance for note in self.notes for instance in self.instances_of(note)]

    @cached_property
    def examples(self) -> list[SimpleNamespace]:
        return [
            example
            for example in self.rows("train_examples", "example_id")
            if example.text is not None
        ]

    @cached_property
    def labelled(self) -> list[SimpleNamespace]:
        return [example for example in self.examples if example.label in CLASSES]

    @cached_property
    def current_notes(self) -> list[SimpleNamespace]:
        """The latest version of each note, with the ``edit_id`` that produced it."""
        notes_by_id = {
            note.doc_id: SimpleNamespace(**vars(note), edit_id=None)
            for note in self.notes
        }
        edits = sorted(
            self.rows("note_edits"), key=lambda edit: (edit.edited_at, edit.edit_id)
        )
        return list((notes_by_id | {edit.doc_id: edit for edit in edits}).values())

    def find(self, text: str | None, offset: int = 0) -> list[KeywordMatch]:
        lowercase_text = (text or "").lower()
        return [
            KeywordMatch(
                rule.rule_id,
                rule.category,
                offset + match.start(),
                offset + match.end() - 1,
                match[0],
            )
            for rule in self.rules
            for match in rule.regex.finditer(lowercase_text)
            if match[0]
        ]

    def tokens(self, text: str) -> list[SimpleNamespace]:
        unk_token = self.vocabulary["[UNK]"]
        return [
            self.vocabulary.get(word, unk_token)
            for word in ["[CLS]", *words(text)[:510], "[SEP]"]
        ]

    def logits(self, text: str) -> list[float]:
        return [
            sum(column)
            for column in zip(*(token.weights for token in self.tokens(text)))
        ]

    def encoding(self, text: str) -> list[float]:
        return [
            sum(column) / len(column)
            for column in zip(*(token.embedding for token in self.tokens(text)))
        ]

    def instances_of(self, note: SimpleNamespace) -> list[Instance]:
        instances = []
        note_sentences = sentences(note.text)
        for target_sentence in note_sentences:
            if matches := self.find(target_sentence.text, target_sentence.begin):
                window = note_sentences[
                    max(target_sentence.number - 1, 0) : target_sentence.number + 2
                ]
                text = " ".join(sentence.text for sentence in window).replace("\r", "")
                instances.append(
                    Instance(
                        note, target_sentence, window, matches, text, self.logits(text)
                    )
                )
        return instances

    def funnel_steps(self) -> dict[str, list[SimpleNamespace]]:
        instance_doc_ids = {instance.note.doc_id for instance in self.instances}
        keyword_notes = [note for note in self.notes if note.phrases]
        regex_notes = [note for note in keyword_notes if note.matches]
        instance_notes = [
            note for note in regex_notes if note.doc_id in instance_doc_ids
        ]
        return {
            "all": self.notes,
            "keyword": keyword_notes,
            "regex": regex_notes,
            "instance": instance_notes,
        }

    def listings(self, resumed_stage: str | None = None) -> list[SimpleNamespace]:
        """Return deduplicated cohort rows, excluding ranges the batch log marks as completed for ``resumed_stage``."""
        completed_starts = {
            entry.range_start
            for entry in self.rows("batch_log")
            if entry.stage == resumed_stage
            and entry.range_end == entry.range_start + 10_000
        }
        return [
            row
            for row in self.rows("cohort", "row_id")
            if range_start(row.row_id) not in completed_starts
        ]

    def candidates(self, resumed_stage: str | None = None) -> list[tuple]:
        matched_ids = {note.doc_id for note in self.notes if note.matches}
        return [
            (cohort_row.doc_id, cohort_row.row_id, range_start(cohort_row.row_id))
            for cohort_row in self.listings(resumed_stage)
            if cohort_row.doc_id in matched_ids
        ]

    def listed_predictions(self, resumed_stage: str | None = None) -> list[tuple]:
        instances_by_doc = group_by(
            self.instances, lambda instance: instance.note.doc_id
        )
        return [
            (cohort_row.row_id, *instance.prediction_row)
            for cohort_row in self.listings(resumed_stage)
            for instance in instances_by_doc[cohort_row.doc_id]
        ]

    def range_reports(self) -> list[tuple]:
        """Count fetched cohort rows, written rows and Active-User predictions for each stage and pending range."""
        all_ids = {note.doc_id for note in self.notes}
        matched_ids = {note.doc_id for note in self.notes if note.matches}
        instances_by_doc = group_by(
            self.instances, lambda instance: instance.note.doc_id
        )
        rows = []
        for start, batch in group_by(
            self.listings("filter"), lambda row: range_start(row.row_id)
        ).items():
            rows.append(
                (
                    "filter",
                    start,
                    *(
                        sum(row.doc_id in ids for row in batch)
                        for ids in (all_ids, matched_ids)
                    ),
                    0,
                )
            )
        for start, batch in group_by(
            self.listings("predict"), lambda row: range_start(row.row_id)
        ).items():
            candidate_ids = [row.doc_id for row in batch if row.doc_id in matched_ids]
            predictions = [
                instance.prediction
                for doc_id in candidate_ids
                for instance in instances_by_doc[doc_id]
            ]
            rows.append(
                (
                    "predict",
                    start,
                    len(candidate_ids),
                    len(predictions),
                    predictions.count("Active-User"),
                )
            )
        return rows

    def charts(self) -> dict[int, list[Instance]]:
        """Group timestamped instances with a definite predicted status by patient, in chronological order."""
        dated = [
            i
            for i in self.instances
            if i.note.patient_id is not None and i.note.note_time
        ]
        ordered = sorted(
            (i for i in dated if i.prediction in DEFINITE),
            key=lambda i: (i.note.note_time, i.key),
        )
        return group_by(ordered, lambda instance: instance.note.patient_id)

    def patient_statuses(self) -> list[tuple]:
        rows = []
        for patient_id, history in self.charts().items():
            latest = history[-1]
            ever_used = any(instance.prediction != "Non-User" for instance in history)
            rows.append(
                (
                    patient_id,
                    latest.prediction,
                    latest.note.note_time.date(),
                    latest.note.doc_id,
                    len(history),
                    ever_used,
                )
            )
        return rows
