"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from gigledger import cli
from tests.support import append_rows, read_output


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: gigledger {command}" in capsys.readouterr().out


def test_clean_and_check_commands_apply_options(tmp_path, capsys):
    listings = [{"name": "Nox Fog", "lineup": "Vo Enzar"}, {"name": "Nox Week"}]
    raw_path = append_rows(tmp_path, "raw_listings", listings)
    events_path = f"{tmp_path}/events"
    results_path = f"{tmp_path}/results"
    options = [
        "--series-tag",
        "NOX",
        "--excluded-names",
        "nox week",
        "--strict-lineups",
    ]
    cli.main(["clean-table", f"{raw_path}/*.parquet", events_path, *options])
    assert read_output(events_path, "event_name", "lineup") == [("FOG", ["VO ENZAR"])]

    cli.main(["check", events_path, results_path, "--rules", "accuracy"])
    assert read_output(results_path, "ruleset") == [("accuracy",)] * 9
    assert "price_presale" in capsys.readouterr().out


@pytest.mark.parametrize("output", ["hdfs:///lake/raw/", "hdfs:///lake"])
def test_rejects_output_path_that_would_overwrite_input(output):
    with pytest.raises(SystemExit, match="raw_path must lie outside table_path"):
        cli.main(["clean-table", "hdfs:///lake/raw", output])


def test_prints_non_dataframe_job_result(tmp_path, capsys):
    raw_path = append_rows(
        tmp_path, "raw_listings", [{"name": "Fog", "start_date": "2019-10-18"}]
    )
    cli.main(
        ["reload-edition", raw_path, f"{tmp_path}/events", f"{tmp_path}/aside", "2019"]
    )
    assert capsys.readouterr().out == "True\n"


def test_streaming_job_processes_available_files_and_exits(tmp_path, capsys):
    raw_path = append_rows(
        tmp_path,
        "raw_listings",
        [{"name": "Fog", "address": "lane 1", "location": "vo"}],
    )
    cli.main(["track-venues", raw_path, f"{tmp_path}/venues", "--files-per-batch", "1"])
    assert "Lane 1" in capsys.readouterr().out


def test_named_query_writes_to_output_path(tmp_path):
    append_rows(tmp_path, "raw_listings", [{"genre": "dub. fog"}])
    cli.main(["query", "genre_split", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert read_output(tmp_path / "out", "genre") == [(["DUB", "FOG"],)]
