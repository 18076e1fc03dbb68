"""Small test corpora. All texts, people and credentials are synthetic."""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from notesieve.sources.frames import create_small_dataframe

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = "key row words spans digest names place term score kept n_words token_ids class_id _word".split()

SYLLABLES = {
    "aa": "ta ko mi ru na se lo vi".split(),
    "bb": "sch ei ung ör pf ach tz ie".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random sentences. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (pos % 9 == 8 or pos == n_words - 1)
        for pos, word in enumerate(words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at the given positions with placeholders prefixed by ``mark``."""
    return " ".join(
        f"{mark}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def create_docs_df(spark, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame from the given texts, with IDs starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


@dataclass(frozen=True)
class Corpus:
    """A corpus directory whose tables can be read as Python objects."""

    folder: str

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    @cached_property
    def texts(self) -> list[tuple[int | None, str]]:
        """The ``(doc_id, text)`` pair for each row, with null text replaced by an empty string."""
        return [(row["doc_id"], row["text"] or "") for row in self.rows("documents")]


def write_corpus(
    folder: Path, documents: list[tuple], benchmark: list[tuple], pages: list[tuple]
) -> Corpus:
    """Write the documents, benchmark and pages tables, each with extra columns to test name collisions."""
    long, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            documents,
            dict(doc_id=long, text=string, lang=string, source=string, n_chars=long),
        ),
        "benchmark": (benchmark, dict(item_id=long, text=string)),
        "pages": (pages, dict(page_id=long, url=string, html=string)),
    }
    for table_name, (rows, columns) in tables.items():
        records = [
            dict(zip(columns, row)) | dict.fromkeys(CLASHING_COLUMNS, "extra")
            for row in rows
        ]
        schema = pa.schema(columns | dict.fromkeys(CLASHING_COLUMNS, string))
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
        )
    return Corpus(str(folder))


def write_edge_case_corpus(folder: Path) -> Corpus:
    """Write a corpus with nulls, empty and very long texts, duplicate IDs and rows, and a match for every operator."""
    item_text = generate_text(1, 30)
    passage = generate_text(2, 60)
    original = generate_text(3, 300)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 34 !!",
        "\x00 a\x1cb\x85c\xa0d    　 e  \xa0 f",
        "🙂 İSTANBUL ΟΔΟΣ.Α straße ﬁ Ａ 漢字かな <|endoftext|>  <|endoftext|>'s it's\n\nend\r\n  ",
        "a" * 3_000,
        "spam " * 400,
        generate_text(4, 40_000) + f" {item_text} " + passage,
        f"{generate_text(5, 25)}\n{item_text.upper()}\n{generate_text(5, 25)}\n\n{generate_text(6, 9)}",
        " ".join(item_text.split()[3:13]),
        " ".join(item_text.split()[3:12]),
        "Two, WORDS and ÉCLAIR but éclair; one two three four five six seven. ΟΔΟΣ",
        f"{generate_text(7, 20)}  {passage}\t{generate_text(8, 20)}",
        original,
        original,
        replace_words(original, 150),
        original.upper(),
        "🙂 ann.b@mail.example.org_c@x.example, 10.0.0.1 10.0.0.256 1.2.3.4.5.6.7.8 "
        + "0" * 5_000
        + "1.1.1.1",
        "4111 1111 1111 1111, 4111-1111-1111-1112, +1 (555) 010-0000, +1 23 and +1 555 0100000 4111111111111111",
        '🙂 API_KEY" : "0123456789abcdef0123" token=secret= abcdefghijklmnop Passwd=short AKIA0123456789ABCD AKIA0123',
        "ghp_"
        + "Z" * 36
        + " https://ann:made-up@host.example/ "
        + "deadbeef" * 2
        + " "
        + "f" * 15,
        " ".join(f"{number:016x}" for number in range(3_000)),
    ]
    documents = [(i, text, None, None, None) for i, text in enumerate(texts)]
    documents += [
        (100 + i, generate_text(100 + i, 50, lang), lang, "web", 0)
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    documents += [
        documents[-1],
        documents[-1],
        (100, generate_text(9, 50), "aa"),
        (None, generate_text(10, 50)),
        (None, None),
    ]
    documents += [(-(2**63), generate_text(11, 50)), (2**63 - 1, generate_text(12, 50))]
    benchmark = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (1, "two words"),
        (2, "Éclair"),
        (3, None),
        (4, "?!"),
        (6, "ΟΔΟΣ"),
    ]
    benchmark += [
        (None, "one two three four five six seven"),
        (5, "one two three four five six eight"),
    ]
    page = (
        1,
        "https://host.example/",
        f"<nav>Menu</nav><article><p>{generate_text(13, 40_000)}<p>End &amp; all</article>",
    )
    return write_corpus(
        folder,
        documents,
        benchmark,
        [page, page, (1, None, ""), (None, None, None), (2, "", "<![x")],
    )
