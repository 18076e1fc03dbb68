"""Tests for running the operators through the CLI. The page and the token it contains are synthetic."""

import pytest
from tokenizers import Tokenizer

from notesieve.llm.cli import COMMANDS, main
from notesieve.llm.corpus import BYTE_BPE_FILE, tokenizer_path
from notesieve.llm.token_files import read_token_files
from tests.llm.corpora import generate_text, write_corpus


@pytest.mark.parametrize("command", [job.__name__ for job in COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"notesieve.llm {command}" in capsys.readouterr().out


def test_commands_chain_end_to_end(spark, tmp_path):
    page = f"<article><p>{generate_text(1, 30)} token=made-up-value<p>Home | News | Contact</article>"
    write_corpus(tmp_path, [], [], [(7, None, page)])
    source = f"{tmp_path}/pages.parquet"
    tokenizer = tokenizer_path(BYTE_BPE_FILE)
    for command, *extra_args in [
        ("extract",),
        ("clean",),
        ("redact",),
        ("tokens", tokenizer, "50256"),
    ]:
        main([command, source, source := f"{tmp_path}/{command}", *extra_args])
    (row,) = read_token_files(spark, source).collect()
    assert (row.doc_id, Tokenizer.from_file(tokenizer).decode(row.token_ids)) == (
        7,
        f"{generate_text(1, 30)} [REDACTED]\n",
    )
