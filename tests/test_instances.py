"""Example-based tests for instance extraction. All notes are synthetic."""

import pytest

from notesieve.functions.sentences import CLINICAL, plain_splitter
from notesieve.operators.documents import prepare_documents
from notesieve.operators.instances import (
    ContextConfig,
    context_window,
    extract_instances,
)
from notesieve.operators.sentences import split_sentences
from notesieve.queries import text
from notesieve.sources.e_cigarette import e_cigarette_lexicon
from tests.helpers import assert_rows_equal, create_notes_df, get_physical_plan

LEXICON = e_cigarette_lexicon()

WORKED_EXAMPLES = {
    "No fever. Uses an E-Cig daily. Sleeps well. Walks often.": [
        (1, 18, 22, "e-cig", "no fever. uses an e-cig daily. sleeps well.")
    ],
    "Denies vaping.": [(0, 6, 12, "vaping", "denies vaping.")],
    "Quit Juul. Now uses Vuse.": [
        (0, 5, 8, "juul", "quit juul. now uses vuse."),
        (1, 20, 23, "vuse", "quit juul. now uses vuse."),
    ],
    "Tried NJOY and Juul.": [(0, 6, 9, "juul njoy", "tried njoy and juul.")],
    "Has a vape pen.": [(0, 5, 9, "vape vape pen", "has a vape pen.")],
    "Water vapor therapy.": [(0, 0, 10, "water vapor", "water vapor therapy.")],
    "Form:___ecig": [(0, 5, 11, "___ecig", "form:___ecig")],
    "Non-vaping household.": [(0, 3, 9, "-vaping", "non-vaping household.")],
    "Tobacco use\r\nJuul daily\r\nNo alcohol": [
        (1, 13, 16, "juul", "tobacco use juul daily no alcohol")
    ],
    "S0. S1. S2. S3. S4. S5. S6. S7. S8. Juul. S10. S11.": [
        (9, 36, 39, "juul", "s8. juul. s10.")
    ],
    "Smokes one cigarette a day.": [],
    "Enjoys walking.": [],
    "Inhaled nicotine.": [],
    "": [],
    None: [],
}


def test_bundled_lexicon_extracts_expected_instances(spark):
    expected = [
        (f"{doc_id}_{row[0]}", doc_id, *row)
        for doc_id, rows in enumerate(WORKED_EXAMPLES.values(), start=1)
        for row in rows
    ]
    assert_rows_equal(
        extract_instances(create_notes_df(spark, *WORKED_EXAMPLES), LEXICON), expected
    )


def test_bundled_lexicon_span_offsets_match_terms(spark, given):
    texts = {note.doc_id: (note.text or "").lower() for note in given.notes}
    instances = text.e_cigarette_instances(spark, given.folder).collect()
    assert instances
    for row in instances:
        matched = texts[row.doc_id][row.span_start : row.span_end + 1].strip(" ")
        assert matched and matched in row.term and matched in row.text


@pytest.mark.parametrize(
    ("before", "after", "context"),
    [
        (0, 0, "juul."),
        (2, 0, "a. b. juul."),
        (0, 1, "juul. c."),
        (9, 9, "a. b. juul. c. d."),
    ],
)
def test_context_window_size(spark, before, after, context):
    notes_df = create_notes_df(spark, "A. B. Juul. C. D.")
    config = ContextConfig(before, after)
    assert_rows_equal(
        extract_instances(notes_df, LEXICON, config).select("text"), [(context,)]
    )
    window_df = context_window(notes_df, LEXICON, config).select(
        "reading_order", "sentence"
    )
    assert_rows_equal(window_df, enumerate(context.split(), start=1))


def test_rejects_negative_window_size():
    with pytest.raises(ValueError):
        ContextConfig(before=-1)


def test_clinical_sentence_splitting(spark):
    notes_df = create_notes_df(
        spark,
        "Dr. Ash saw a 60 y.o. pt. Takes 0.5 mg b.i.d. Kept. 1.2.3 e.g.e.g. So. e.go",
    )
    sentences = [
        row.text for row in sorted(split_sentences(notes_df, CLINICAL).collect())
    ]
    assert sentences == [
        "dr. ash saw a 60 y.o. pt. takes 0.5 mg b.i.d. kept.",
        "1.2.3 e.g.e.g. so.",
        "e.",
        "go",
    ]


def test_custom_sentence_terminators(spark):
    sentences_df = split_sentences(
        create_notes_df(spark, "a. b;; c"), plain_splitter(";")
    )
    assert_rows_equal(sentences_df, [(1, 0, 0, 5, "a. b;;"), (1, 1, 7, 7, "c")])


def test_custom_column_names(spark):
    notes_df = create_notes_df(spark, "ABC").toDF("DocumentId", "Body")
    prepared_df = prepare_documents(notes_df, "DocumentId", "Body")
    assert [row.asDict() for row in prepared_df.collect()] == [
        {"doc_id": 1, "text": "abc"}
    ]


def test_large_note_is_not_truncated(spark):
    repeats = 40_000
    instances_df = extract_instances(
        create_notes_df(spark, "Feels 🙂 today. Uses Juul. " * repeats), LEXICON
    )
    assert tuple(instances_df.selectExpr("count(*)", "max(span_end)").first()) == (
        repeats,
        26 * repeats - 3,
    )


def test_extraction_shuffles_only_output_and_uses_no_python_udfs(spark, given):
    plan = get_physical_plan(
        extract_instances(
            spark.read.parquet(given.path("notes")).select("doc_id", "text"), LEXICON
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("Generate")
    assert plan.count("lower(") == plan.count("regexp_extract_all(") == 1
    assert "Python" not in plan and "Join" not in plan
