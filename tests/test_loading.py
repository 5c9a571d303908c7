"""Loads are idempotent, can be chained and resumed, and retain rejected records."""

import os
from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    index_by_key,
    make_result_row,
    make_df,
    collect_rows,
    run_sql,
    write_source,
    write_table,
)
from topcut.plans.loading import incremental, nightly, refined
from topcut.plans.loading.corrections import merge_corrections
from topcut.plans.loading.deck_ids import decks_dim_upsert, new_decks, upsert_decks
from topcut.plans.loading.incremental import DECK_TOTALS_TABLE, ingest_load, catch_up
from topcut.plans.loading.refined import load_sheets
from topcut.sources.outputs import OutputFolder
from topcut.sources.schemas import DECKS, RESULTS

SUBMITTED = datetime(2024, 12, 1)


def _make_sheet_row(sheet_id, line, tournament, deck, position="1", day="2024-11-30"):
    return sheet_id, line, tournament, line, deck, position, day, None, SUBMITTED


def _raise_interrupted(*_):
    raise InterruptedError


def test_deck_upsert_assigns_unused_ids_and_preserves_existing_rows(spark, source_dir):
    rows = collect_rows(decks_dim_upsert(spark, source_dir))
    assert_same_rows(
        [row[:2] for row in rows if not row[2]], run_sql(source_dir, "FROM decks_dim")
    )
    inserted = index_by_key(row[:2] for row in rows if row[2])
    new_names_sql = """SELECT trim(deck_text, ' ') AS name FROM sheet_rows WHERE name <> ''
                  EXCEPT SELECT deck FROM decks_dim WHERE deck_id IS NOT NULL"""
    assert_same_rows(inserted.values(), run_sql(source_dir, new_names_sql))
    used_ids_sql = (
        "SELECT deck_id FROM decks_dim UNION SELECT deck_id FROM tournaments_fact"
    )
    assert inserted.keys().isdisjoint(
        [None, *index_by_key(run_sql(source_dir, used_ids_sql))]
    )


def test_assign_new_deck_ids_retries_on_collision(spark):
    names_df = make_df(spark, DECKS, [(None, f"new {i}") for i in range(12)])
    decks_df = make_df(spark, DECKS, [(deck_id, "listed") for deck_id in range(8)])
    results_df = make_df(
        spark, RESULTS, [make_result_row(deck_id) for deck_id in range(8, 16)]
    )
    assigned = index_by_key(new_decks(names_df, decks_df, results_df, id_limit=60))
    assert len(set(assigned.values())) == len(assigned) == 12
    assert assigned.keys() <= set(range(16, 60))


def test_upsert_decks_is_idempotent(spark, source_folders, tmp_path):
    source = source_folders["awkward"]
    first = upsert_decks(spark, source, tmp_path / "first")
    second = upsert_decks(spark, first.path, tmp_path / "second", feed_dir=source)
    assert second.read("new_decks").isEmpty()
    assert_same_rows(second.read(DECKS), collect_rows(first.read(DECKS)))


def test_load_sheets_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    source = write_source(
        tmp_path / "in",
        tournaments_fact=[
            make_result_row(tournament=1),
            make_result_row(tournament=2),
            make_result_row(tournament=None),
        ],
        decks_dim=[(7, "Alpha"), (1, "Alpha"), (None, "Bravo")],
        sheet_rows=[
            _make_sheet_row(10, 1, 1, "Superseded"),
            *[_make_sheet_row(11, 1, 1, " Alpha ", "03", "30/11/2024")] * 2,
            _make_sheet_row(11, 2, 1, "Bravo", "", None),
            _make_sheet_row(12, 1, 2, "Charlie", "5-8"),
        ],
    )
    output = OutputFolder(spark, tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refined, "replace_tournaments", _raise_interrupted)
        load_sheets(spark, source, output.path)
    assert output.tables() == []

    load_sheets(spark, source, output.path)
    ((bravo_id, deck_name),) = collect_rows(output.read("new_decks"))
    expected = [
        (1, 1, 1, 3, date(2024, 11, 30), SUBMITTED),
        (1, 2, bravo_id, None, None, SUBMITTED),
        make_result_row(tournament=2),
        make_result_row(tournament=None),
    ]
    assert deck_name == "Bravo"
    assert_same_rows(output.read(RESULTS), expected)
    rejected_df = output.read("rejected_lines").select(
        "sheet_id", "position_text", "status"
    )
    assert collect_rows(rejected_df) == [(12, "5-8", "bad_position")]

    load_sheets(spark, output.path, output.path, feed_dir=source)
    assert_same_rows(output.read(RESULTS), expected)
    assert output.read(DECKS).count() == 4


def test_merge_corrections_is_idempotent(spark, source_folders, tmp_path):
    source = source_folders["awkward"]
    output = merge_corrections(spark, source, tmp_path)
    merged_rows = collect_rows(output.read(RESULTS))
    merge_corrections(spark, output.path, output.path, feed_dir=source)
    assert_same_rows(output.read(RESULTS), merged_rows)
    rejected_sql = """SELECT DISTINCT *, 'unknown_kind' FROM result_corrections
                WHERE kind NOT IN ('upsert', 'delete')"""
    assert_same_rows(output.read("rejected_corrections"), run_sql(source, rejected_sql))


def test_ingest_load_skips_duplicate_load(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    load_df = make_df(spark, RESULTS, [make_result_row()])
    ingested = [
        ingest_load(output, load_df, label) for label in ("monday", "tuesday", "monday")
    ]
    assert ingested == [True, True, False]
    assert output.read(DECK_TOTALS_TABLE).first().appearances == 2


def test_catch_up_resumes_without_rereading_completed_loads(
    spark, tmp_path, monkeypatch
):
    earlier_row = make_result_row(1, 1, "2022-05-01", loaded="2022-05-02")
    later_rows = [make_result_row(1, 9, "2021-01-01", loaded="2023-01-01")]
    source = write_source(tmp_path / "in", tournaments_fact=[earlier_row, *later_rows])

    def fail_after_first_year(output, *args, ingest_year=incremental._take_year):
        return _raise_interrupted() if output.tables() else ingest_year(output, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "_take_year", fail_after_first_year)
        catch_up(spark, source, tmp_path / "out")

    pruned_source = write_source(tmp_path / "archived", tournaments_fact=later_rows)
    output = catch_up(spark, pruned_source, tmp_path / "out")
    assert collect_rows(output.read(DECK_TOTALS_TABLE)) == [
        (1, 2, 1, date(2021, 1, 1), date(2022, 5, 1))
    ]

    later_rows.append(make_result_row(1, 2, "2023-06-01", loaded="2023-06-02"))
    extended_source = write_source(
        tmp_path / "grown", tournaments_fact=[earlier_row, *later_rows]
    )
    catch_up(spark, extended_source, output.path)
    assert collect_rows(output.read(DECK_TOTALS_TABLE)) == [
        (1, 3, 2, date(2021, 1, 1), date(2023, 6, 1))
    ]


def test_catch_up_counts_late_rows_once_and_skips_ingested_files(spark, tmp_path):
    source = tmp_path / "in put"
    output_dir = tmp_path / "out"
    first_file = source / f"{RESULTS}.parquet" / "taken [1].parquet"
    write_table(first_file, RESULTS, [make_result_row(loaded="2024-01-07")])
    catch_up(spark, source, output_dir)

    # Corrupt the ingested file so that any attempt to reread it fails.
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_table(
        first_file.with_name("equal.parquet"),
        RESULTS,
        [make_result_row(loaded="2024-01-07")],
    )
    write_table(
        first_file.with_name("older.parquet"),
        RESULTS,
        [make_result_row(loaded="2024-01-06")],
    )
    for _ in range(2):
        assert (
            catch_up(spark, source, output_dir)
            .read(DECK_TOTALS_TABLE)
            .first()
            .appearances
            == 3
        )


def test_catch_up_raises_when_ingested_year_loses_rows(spark, tmp_path):
    output_dir = tmp_path / "out"
    catch_up(
        spark,
        write_source(tmp_path / "all", tournaments_fact=[make_result_row()] * 2),
        output_dir,
    )
    with pytest.raises(ValueError, match="2 results of 2024 have left"):
        catch_up(
            spark,
            write_source(tmp_path / "less", tournaments_fact=[make_result_row()]),
            output_dir,
        )


def test_nightly_refresh_is_atomic(spark, tmp_path, monkeypatch):
    source = write_source(
        tmp_path / "in",
        tournaments_fact=[make_result_row(tournament=1), make_result_row(tournament=2)],
        decks_dim=[(1, "Alpha")],
        sheet_rows=[
            *(_make_sheet_row(10, line, 1, "Bravo") for line in (1, 2, 3)),
            _make_sheet_row(10, 4, 1, " "),
        ],
        result_corrections=[
            (1, 1, 3, "upsert", 1, 9, None, datetime(2024, 1, 1)),
            (2, 1, 2, "review", 1, 9, None, SUBMITTED),
        ],
    )
    with pytest.raises(FileNotFoundError, match="missing/sheet_rows"):
        nightly.refresh_all(spark, source, tmp_path / "out", tmp_path / "missing")
    assert not (tmp_path / "out").exists()

    output = nightly.refresh_all(spark, source, tmp_path / "out")
    published_paths = {name: output.locate(name) for name in output.tables()}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(nightly, "write_dashboard", _raise_interrupted)
        nightly.refresh_all(spark, source, output.path)
    assert {name: output.locate(name) for name in output.tables()} == published_paths

    nightly.refresh_all(spark, source, output.path)
    assert [row[:3] for row in collect_rows(output.read("report"))] == [
        ("bravo", 2, 2),
        ("alpha", 2, 1),
    ]
    reasons = [
        output.read(f"rejected_{name}").first().status
        for name in ("lines", "corrections")
    ]
    assert reasons == ["no_deck", "unknown_kind"]
