"""End-to-end CLI tests covering arguments, console output and written files."""

import csv

import pytest

from tests.support import make_result_row, write_source, write_table
from topcut.catalog import QUERIES
from topcut.cli import main
from topcut.sources.schemas import RESULTS

NAME = ' Alpha, "the first"\n'

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "in", tournaments_fact=[make_result_row()] * 2, decks_dim=[(1, NAME)]
    )


def _run_cli(capsys, *args):
    assert main([str(arg) for arg in args]) == 0
    return capsys.readouterr().out


def test_list_prints_all_query_names(capsys):
    assert QUERIES.keys() <= set(_run_cli(capsys, "list").split())


def test_show_prints_rows(capsys, source):
    assert "TOPPERS" in _run_cli(capsys, "show", "deck_performance", "--source", source)


def test_csv_export_preserves_deck_names(capsys, source, tmp_path):
    target = tmp_path / "csv"
    _run_cli(
        capsys,
        "export",
        "scan_decks",
        "--source",
        source,
        "--to",
        target,
        "--format",
        "csv",
    )
    with next(target.glob("*.csv")).open(newline="") as csv_file:
        assert list(csv.DictReader(csv_file)) == [{"deck_id": "1", "deck": NAME}]


def test_load_output_is_valid_dashboard_source(capsys, source, tmp_path):
    refined = tmp_path / "refined"
    dashboard = tmp_path / "dashboard"
    _run_cli(capsys, "load", "corrections", "--source", source, "--output", refined)
    dashboard_stdout = _run_cli(
        capsys, "publish", "dashboard", "--source", refined, "--output", dashboard
    )
    assert "dividers, points, report, series" in dashboard_stdout
    assert "rgb(255, 0, 0)" in _run_cli(capsys, "read", "points", "--output", dashboard)
    assert "sampled_rows" in _run_cli(
        capsys, "show", "sampled_deck_preview", "--source", refined
    )
    tallies_stdout = _run_cli(
        capsys, "publish", "tallies", "--source", refined, "--output", tmp_path / "sums"
    )
    assert "deck_tallies" in tallies_stdout
    assert "/points/commit=" in _run_cli(
        capsys, "locate", "points", "--output", dashboard
    )
    assert not _run_cli(capsys, "superseded", "--output", dashboard)


def test_land_and_follow_commands_ingest_inbox_files(capsys, source, tmp_path):
    write_table(tmp_path / "inbox" / "first.parquet", RESULTS, [make_result_row()])
    path_args = "--inbox", tmp_path / "inbox", "--output", tmp_path / "out"
    _run_cli(capsys, "land", "results", *path_args)
    assert "distinct_finishes, runs" in _run_cli(
        capsys, "follow", "runs", "--source", source, *path_args
    )


def test_missing_source_fails_and_reports_path(capsys, tmp_path):
    assert main(["show", "deck_stats", "--source", str(tmp_path)]) == 1
    assert f"{tmp_path}/tournaments_fact.parquet" in capsys.readouterr().err


def test_missing_inbox_fails_and_reports_path(capsys, tmp_path):
    assert (
        main(
            ["land", "results", "--inbox", f"{tmp_path}/in", "--output", str(tmp_path)]
        )
        == 1
    )
    assert f"Inbox not found: {tmp_path}/in" in capsys.readouterr().err
