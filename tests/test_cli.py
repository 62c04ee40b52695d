"""Command-line entry points: usage on missing arguments, and one end-to-end run."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark import cli


@pytest.mark.parametrize(
    "main,argv",
    [
        (cli.main, []),
        (cli.main, ["word-count"]),
        (cli.main, ["text-to-parquet", "only-input"]),
        (cli.main, ["reset-cursor", "group", "topic"]),
    ],
)
def test_usage_message_when_arguments_are_missing(main, argv, capsys):
    with pytest.raises(SystemExit) as stop:
        main(argv)
    assert stop.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_word_count_command_writes_pairs_and_refuses_an_existing_folder(spark):
    folder = tempfile.mkdtemp()
    source = os.path.join(folder, "in.txt")
    with open(source, "w") as fh:
        fh.write("a b  b\n\n  \nc\ta b \n")
    out = os.path.join(folder, "counts")
    assert cli.main(["word-count", source, out]) == 0
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == ["(,2)", "(a,1)", "(b,3)", "(c\ta,1)"]
    with pytest.raises(Exception):
        cli.main(["word-count", source, out])
