"""Edge-case study dataset. All notes, patients and labels are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from notesieve.classes import CLASSES

LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
NUMBERS = pa.list_(pa.float64())
TABLE_SCHEMAS = {
    "notes": dict(
        doc_id=LONG,
        patient_id=LONG,
        template_type=TEXT,
        note_time=TIME,
        loaded_at=TIME,
        text=TEXT,
    ),
    "note_edits": dict(edit_id=LONG, doc_id=LONG, edited_at=TIME, text=TEXT),
    "cohort": dict(doc_id=LONG, row_id=LONG),
    "patients": dict(patient_id=LONG, birth_year=pa.int32(), sex=TEXT),
    "search_terms": dict(term_id=LONG, keyword=TEXT),
    "lexicon_rules": dict(rule_id=LONG, pattern=TEXT, category=TEXT),
    "lexicon_draft": dict(line_no=LONG, line_text=TEXT),
    "batch_log": dict(stage=TEXT, range_start=LONG, range_end=LONG),
    "train_examples": dict(
        example_id=LONG,
        doc_id=LONG,
        text=TEXT,
        term=TEXT,
        template_type=TEXT,
        label=TEXT,
    ),
    "model_vocab": dict(token_id=LONG, token=TEXT, weights=NUMBERS, embedding=NUMBERS),
    "model_outputs": dict(example_id=LONG, model_id=LONG, logits=NUMBERS),
    "model_configs": dict(
        model_id=LONG,
        model_name=TEXT,
        feature_set=TEXT,
        problem_type=TEXT,
        function_to_apply=TEXT,
        class_labels=pa.list_(TEXT),
    ),
}

RULES = [
    (1, r"(\b|_{2,})e[ -]{0,2}cigs?\b", "noun"),
    (2, r"\b[ -]?vap(ing|es|e)\b", "verb"),
    (3, r"\bvape[ -]?pens?\b", "noun"),
    (4, r"\be\. ?cig\b", "noun"),
    (5, r"electronic\s+pipe", "noun"),
    (6, r"mistral", "brand"),
    (7, r"\bmistral\b", "brand"),
    (8, r"^pods\b", "noun"),
    (9, r"(?i)\béBUL(I)\1?X", "brand"),
    (5_000_000_000, r"\bneverfound\b", "it's a 'brand'"),
]

TEXTS = [
    None,
    "",
    " \t\r\n\x0b",
    "\xa0",
    "...!?",
    "vape",
    "No fever. Uses an E-Cig daily. Sleeps well. Walks often.",
    "Denies vaping.Quit Mistral!!Uses a vape pen?! ... end",
    "🙂🙂 smoker 🙂. Never 🙂vaping🙂 or ☑️vape. Ok",
    "évape vapeé vape_ 𝐚vape vape𝐚 ٣vape smoke𝐚 𝐚smoke",
    "Tobacco use\r\nUses vape\rdaily\r\n\r\nNo alco\rhol\r\n",
    "Form:___ecig, _ecig and non-vaping",
    "Smoke: tried an e. cig once",
    "electronic\npipe, electronic\xa0pipe and electronic \t pipe",
    "Empty. Pods daily. Two pods.",
    "Vape. Vape. Vape. vape vape vapes VAPE-PEN mistralmistral",
    "ΟΔΥΣΣΕΥΣ quit Ébuliix; pack-years: 3",
    "mistral mistrel mistrell misrell mistrl vaping vapping wapping caping unrelated",
    " ".join(f"S{i}." for i in range(9)) + " Mistral. S10. S11.",
    "word " * 509 + "xmistral " + "word " * 5,
    "one two. " + "word " * 508 + "vape quit",
    "a " * 509 + "vape",
    "Denies vaping. " * 700,
    "x" * 70 + "mistral " + "x" * 69 + "mistrel " + "x" * 70 + "mistrel " + "y" * 3000,
]
PHRASES = [
    "Uses vape daily.",
    "Quit vaping.",
    "Denies e-cig.",
    "Asked about mistral.",
    "Water vape.",
    "No smoke.",
]
CLASS_BY_CUE = dict(zip(("uses", "asked", "denies", "water", "quit"), CLASSES))

# Falls in the hour skipped by daylight saving time in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = TABLE_SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_edge_case_study(folder: Path) -> None:
    rng = random.Random(7)
    notes = _make_notes(rng)
    tables = {
        "notes": notes + notes[::3] + notes[6:8] * 20,
        "note_edits": _make_edits(),
        "cohort": _make_cohort(len(notes)),
        "patients": [(1, 1950, "F"), (2, None, "M"), (3, 2021, None), (9, 1980, "U")],
        "search_terms": list(
            enumerate(
                [
                    "smoke",
                    " Vape ",
                    "vaping",
                    "E-Cig",
                    "e cig",
                    "pack years",
                    "--",
                    "",
                    None,
                ]
            )
        ),
        "lexicon_rules": RULES,
        "lexicon_draft": _make_draft_lexicon(),
        "batch_log": _make_ledger(),
        "train_examples": _make_examples(rng),
        "model_vocab": _vocabulary(rng),
        "model_configs": _make_model_configs(),
        "model_outputs": _make_model_outputs(rng),
    }
    for table_name, rows in tables.items():
        write_table(
            folder / f"{table_name}.parquet" / "first.parquet", table_name, rows[::2]
        )
        write_table(
            folder / f"{table_name}.parquet" / "second.parquet", table_name, rows[1::2]
        )


def _make_notes(rng: random.Random) -> list[tuple]:
    texts = TEXTS + [
        " Seen today. Fine. ".join(rng.choices(PHRASES, k=rng.randint(1, 3)))
        for _ in range(60)
    ]
    rows = []
    for doc_id, text in enumerate(texts, start=1):
        note_time = DST_GAP_TIMESTAMP + timedelta(
            hours=rng.choice([-9000, -5, 0, 0, 7, 700, 8100, 30000])
        )
        loaded_at = note_time + timedelta(hours=24, microseconds=rng.choice([-1, 0, 1]))
        patient_id = rng.choice([1, 1, 1, 2, 3, 4, None])
        template_type = rng.choice(["INTAKE", "intake ", None])
        rows.append(
            (
                doc_id,
                patient_id,
                template_type,
                None if doc_id % 11 == 0 else note_time,
                loaded_at,
                text,
            )
        )
    return rows


def _make_edits() -> list[tuple]:
    early = datetime(2020, 1, 1)
    late = datetime(2020, 2, 1)
    rows = [
        (1, 7, late, "Nothing to report."),
        (2, 7, early, "Uses vape."),
        (3, 8, early, None),
        (4, 9, early, None),
        (5, 9, late, "Back. Quit vaping."),
        (6, 23, late, "Uses mistral."),
        (7, 23, late, "Denies mistral."),
        (8, 900, early, "New note: e-cig"),
        (9, 901, early, None),
        (10, 1, early, "vape pen"),
    ]
    return rows + rows[:4]


def _make_cohort(n_notes: int) -> list[tuple]:
    rows = [(doc_id, 9_990 + doc_id) for doc_id in range(1, n_notes - 5)]
    rows += [
        (7, 1),
        (7, 0),
        (8, -10_000),
        (None, 30_001),
        (999, 30_002),
        (2, 30_003),
        (9, 2**62 + 1),
    ]
    return rows + rows[::4]


def _make_draft_lexicon() -> list[tuple]:
    lines = [f"{pattern},{category}" for _, pattern, category in RULES[:3] + RULES[6:7]]
    lines += [
        " \\bsmoke\\b ,\tnoun\r",
        r"\b(tobacco)?,noun",
        "(a,noun",
        "a*,noun",
        "(?P<x>a),noun",
        r"\h{9},noun",
    ]
    return list(
        enumerate(
            lines + ["no comma", ",noun", "a,", ",", " \r", "", None, "\xa0"], start=1
        )
    )


def _make_ledger() -> list[tuple]:
    return [
        ("filter", 1, 10_001),
        ("filter", 1, 10_001),
        ("filter", 10_001, None),
        ("filter", 10_001, None),
        ("filter", 10_001, 200),
        ("filter", 10_001, 15_001),
        ("Filter", 10_001, 20_001),
        ("predict", 10_000, 20_000),
        ("predict", -9_999, 1),
        ("predict", 20_001, 30_001),
    ]


def _make_examples(rng: random.Random) -> list[tuple]:
    rows = []
    for example_id in range(150):
        cue = rng.choice(list(CLASS_BY_CUE))
        term = rng.choice([" Vape", "vape", "é-cig", "", None])
        template = rng.choice(["A", "a ", None])
        rows.append(
            (
                example_id,
                example_id // 2 - 10,
                f"Today {cue.upper()} vape.",
                term,
                template,
                CLASS_BY_CUE[cue],
            )
        )
    rows += [
        (200, 1, None, "vape", "A", CLASSES[0]),
        (201, 5, "?!", "only held out", "unseen", CLASSES[1]),
        (202, 2, "uses vape", "🙂", "Ａ", "Skip"),
        (203, 2, "uses mistral", "vape", "A", None),
        (204, 3, "today " * 600 + "quit", "vape", "A", "active-user"),
    ]
    return rows + rows[::7]


def _vocabulary(rng: random.Random) -> list[tuple]:
    tokens = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "vape", "today", *CLASS_BY_CUE]
    return [
        (
            100 - token_id,
            token,
            [
                2.0 * (CLASS_BY_CUE.get(token) == label) + (token == "[PAD]") * i
                for i, label in enumerate(CLASSES)
            ],
            [0.0] + [rng.randint(-8, 8) / 8 for _ in range(31)],
        )
        for token_id, token in enumerate(tokens)
    ]


def _make_model_configs() -> list[tuple]:
    labels = list(CLASSES)
    reversed_labels = list(CLASSES[::-1])
    return [
        (1, "cedar", "embedding", None, "sigmoid", labels),
        (2, "damson", None, "single_label_classification", None, reversed_labels),
        (3, "cedar", "embedding_term", "multi_label_classification", "none", labels),
        (4, "one", None, "single_label_classification", None, labels[2:3]),
        (5, "three", None, "regression", None, labels[:3]),
        (6, "raw", None, None, None, []),
        (7, "unknown", None, None, "Sigmoid", []),
        (8, "rare", None, None, None, labels),
    ]


def _make_model_outputs(rng: random.Random) -> list[tuple]:
    def sample_logits(length: int) -> list[float]:
        return rng.choices([-1000.0, -2.0, 0.0, 0.0, 0.5, 1.0, 50.0, 1000.0], k=length)

    invalid = [
        None,
        [],
        [1.0, None, 0.0, 0.0, 0.0],
        [float("nan")] * 5,
        [float("-inf"), 0.0, 0.0, 0.0, 0.0],
        [0.0] * 6,
    ]
    length_by_model = {1: 5, 2: 5, 3: 5, 4: 1, 5: 3, 6: 2, 7: 2, 99: 5}
    rows = [
        (
            example_id,
            model_id,
            rng.choice(invalid) if rng.random() < 0.15 else sample_logits(length),
        )
        for example_id in [*range(40), *range(200, 206)]
        for model_id, length in length_by_model.items()
    ]
    return rows + rows[::5] + [(0, 8, [0.0] * 5)]
