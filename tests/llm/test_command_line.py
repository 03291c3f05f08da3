"""Test the command-line interface for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from kerbside.llm import __main__ as command_line


def test_writes_result_to_table_path(
    spark, sample_dir, sample_documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["benchmark_leaks", "--data", sample_dir, "--table", f"{tmp_path}/leaks"]
    )
    assert len(pq.read_table(tmp_path / "leaks")) == len(sample_documents)


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in command_line.QUERIES)
