"""Test the report, chart and publishing job against hand-computed results."""

import logging
from datetime import date

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_result_row,
    make_df,
    collect_rows,
    sample_dir,
    write_source,
)
from topcut.functions.categories import CATEGORIES
from topcut.operators.quadrants import filter_by_category, order_report
from topcut.plans.breakdowns.circuits import publish_circuit_reports, read_circuit
from topcut.plans.dashboard import refresh
from topcut.plans.dashboard.chart import (
    CHART_COLUMNS,
    build_chart_dividers,
    build_chart_points,
    chart_series,
)
from topcut.plans.dashboard.finishes import publish_finishes
from topcut.plans.dashboard.refresh import publish_dashboard
from topcut.plans.dashboard.report import build_report, deck_performance
from topcut.sources.schemas import DECKS, RESULTS

NAMES = list(
    enumerate(
        ["Alpha", "Bravo", "Charlie", "Delta", "Echo", "Foxtrot", "Golf"], start=1
    )
)
POSITIONS = {
    1: [1, 4, 5, 8],
    2: [2, 3, 6],
    3: [4, 5, 6, 7, 8, 9, 9],
    4: [5, 16],
    5: [1],
    6: [1],
}
RESULT_ROWS = [
    make_result_row(deck, position)
    for deck, positions in POSITIONS.items()
    for position in positions
]


def _make_report(spark, results, decks, **thresholds):
    return build_report(
        make_df(spark, RESULTS, results), make_df(spark, DECKS, decks), **thresholds
    )


def _collect_report_metrics(report):
    return collect_rows(order_report(report).drop("first_seen", "last_seen"))


@pytest.fixture(scope="module")
def report(spark):
    return _make_report(spark, RESULT_ROWS, NAMES)


def test_thresholds_are_inclusive_and_mean_excludes_single_appearance_decks(report):
    assert _collect_report_metrics(report) == [
        ("charlie", 7, 1, 14.29, "QUERIDINHOS DOS FÃS"),
        ("alpha", 4, 2, 50.0, "TOPPERS"),
        ("bravo", 3, 2, 66.67, "HIDDEN GEMS"),
        ("delta", 2, 0, 0.0, "CRINGES"),
    ]
    assert collect_rows(build_chart_dividers(report)) == [(4.0, 50.0)]


def test_groups_decks_by_raw_name(spark):
    decks = [
        (1, "Ember"),
        (2, "EMBER"),
        (3, "Tide"),
        (4, "Tide"),
        (5, None),
        (6, "Gale"),
    ]
    decks += [(6, "Gale"), (7, "Éclair"), (8, "Moss"), (9, "moss"), (None, "Void")]
    positions = {1: [1, 9], 2: [2, 3, 7], 3: [5], 4: [6], 5: [1, None, None], 6: [2]}
    positions |= {7: [0, -1, 4, 5], 8: [1], 9: [1], 99: [1, 2], None: [1, 2]}
    results = [
        make_result_row(deck, position)
        for deck in positions
        for position in positions[deck]
    ]
    assert _collect_report_metrics(_make_report(spark, results, decks)) == [
        ("éclair", 4, 3, 75.0, "TOPPERS"),
        ("ember", 3, 2, 66.67, "TOPPERS"),
        (None, 3, 1, 33.33, "QUERIDINHOS DOS FÃS"),
        ("gale", 2, 2, 100.0, "HIDDEN GEMS"),
        ("ember", 2, 1, 50.0, "HIDDEN GEMS"),
        ("tide", 2, 0, 0.0, "CRINGES"),
    ]


def test_date_range_covers_all_finishes_and_ignores_nulls(spark):
    results = [
        make_result_row(1, 9, "2024-01-01"),
        make_result_row(1, 1, None),
        make_result_row(1, None, "2024-03-01"),
    ]
    results += [make_result_row(2, day=None)] * 2
    date_ranges = _make_report(spark, results, NAMES).select(
        "deck", "first_seen", "last_seen"
    )
    assert_same_rows(
        date_ranges,
        [("alpha", date(2024, 1, 1), date(2024, 3, 1)), ("bravo", None, None)],
    )


def test_quadrant_uses_rounded_rate(spark):
    results = [make_result_row(1, 1)] * 5000 + [make_result_row(1, 9)] * 5001
    results += [make_result_row(2, 1)] * 4999 + [make_result_row(2, 9)] * 5000
    assert _collect_report_metrics(_make_report(spark, results, NAMES)) == [
        ("alpha", 10_001, 5000, 50.0, "TOPPERS"),
        ("bravo", 9999, 4999, 49.99, "CRINGES"),
    ]


def test_thresholds_are_configurable(spark):
    custom_report = _make_report(
        spark, RESULT_ROWS, NAMES, top_n=8, min_appearances=4, rate_threshold=75
    )
    assert _collect_report_metrics(custom_report) == [
        ("charlie", 7, 5, 71.43, "QUERIDINHOS DOS FÃS"),
        ("alpha", 4, 4, 100.0, "HIDDEN GEMS"),
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.none() | st.integers(-1, 9)), min_size=8)
)
def test_report_ignores_row_order_and_single_appearance_decks(spark, entries):
    results = [make_result_row(*entry) for entry in entries]
    metrics = _collect_report_metrics(_make_report(spark, results, NAMES))
    assert (
        _collect_report_metrics(
            _make_report(spark, [make_result_row(7), *reversed(results)], NAMES)
        )
        == metrics
    )
    assert all(
        0 <= top_count <= appearances for _, appearances, top_count, *_ in metrics
    )
    assert metrics[0][-1] in ("TOPPERS", "QUERIDINHOS DOS FÃS")


def test_report_is_sorted_by_appearances_and_rate_descending(spark):
    report = deck_performance(spark, sample_dir("sf0.01"))
    keys = [(row.appearances, row.top_rate) for row in report.collect()]
    assert keys == sorted(keys, reverse=True)


def test_reads_minimal_database_export_with_different_column_case_and_types(
    spark, tmp_path
):
    duckdb.connect().execute(
        f"""CREATE TABLE tournaments_fact (Deck_ID SMALLINT, POSITION BIGINT, date TIMESTAMP);
            CREATE TABLE decks_dim (deck_id INT, Deck VARCHAR);
            INSERT INTO tournaments_fact VALUES (1, 1, '2024-01-06 19:30'), (1, 9, '2024-01-06');
            INSERT INTO decks_dim VALUES (1, 'Alpha');
            EXPORT DATABASE '{tmp_path}' (FORMAT parquet)"""
    )
    day = date(2024, 1, 6)
    report = deck_performance(spark, tmp_path)
    assert collect_rows(report) == [("alpha", 2, 1, 50.0, day, day, "TOPPERS")]


def test_each_report_row_belongs_to_one_category(report):
    row_counts = [
        filter_by_category(report, category).count()
        for category in (*CATEGORIES, "toppers")
    ]
    assert row_counts == [1, 1, 1, 1, 0]


def test_chart_point_includes_series_size_and_tooltip(report):
    tooltip = "<b>alpha</b><br>Total de Aparições: 4<br>Taxa de Top 4: 50.00%<br>"
    tooltip += "Quantidade de Top 4: 2<br>"
    points = build_chart_points(report.drop("first_seen", "last_seen")).filter(
        "deck = 'alpha'"
    )
    assert collect_rows(points) == [
        (1, "TOPPERS", "rgb(255, 0, 0)", "alpha", 4, 50.0, 12, tooltip)
    ]


@pytest.mark.parametrize("kept", range(len(CHART_COLUMNS)))
def test_chart_error_reports_first_missing_column(report, kept):
    with pytest.raises(KeyError, match=f"Column {CHART_COLUMNS[kept]} "):
        build_chart_points(report.drop(*CHART_COLUMNS[kept:]))


def test_chart_drops_unknown_categories_and_keeps_empty_series(report):
    relabelled = report.replace("CRINGES", "OTHER", "category")
    assert {row.deck for row in build_chart_points(relabelled).collect()} == {
        "alpha",
        "bravo",
        "charlie",
    }
    series = collect_rows(chart_series(relabelled))
    assert series[-1] == (4, "CRINGES", "rgb(128, 128, 128)", 0, 0, 4, 50)


def test_refresh_replaces_all_tables_atomically(spark, tmp_path, monkeypatch):
    small_source = write_source(
        tmp_path / "small", tournaments_fact=RESULT_ROWS[:4], decks_dim=NAMES
    )
    full_source = write_source(
        tmp_path / "full", tournaments_fact=RESULT_ROWS, decks_dim=NAMES
    )
    output = publish_dashboard(spark, small_source, tmp_path / "out")

    def get_row_counts():
        return {name: output.read(name).count() for name in output.tables()}

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "chart_series", lambda report: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish_dashboard(spark, full_source, output.path)
    assert get_row_counts() == {"report": 1, "points": 1, "dividers": 1, "series": 4}

    publish_dashboard(spark, full_source, output.path)
    assert get_row_counts() == {"report": 4, "points": 4, "dividers": 1, "series": 4}
    assert collect_rows(output.read("report")) == collect_rows(
        deck_performance(spark, full_source)
    )


def test_missing_source_reports_path_and_writes_no_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere/tournaments_fact.parquet"):
        publish_dashboard(spark, tmp_path / "nowhere", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_empty_report_logs_warning(spark, tmp_path, caplog):
    source = write_source(
        tmp_path / "in", tournaments_fact=[make_result_row()], decks_dim=NAMES
    )
    with caplog.at_level(logging.WARNING, "topcut"):
        output = publish_dashboard(spark, source, tmp_path / "out")
    assert "the dashboard is empty" in caplog.text
    assert all(output.read(name).isEmpty() for name in output.tables())


def _get_partition_filters(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("PartitionFilters: [")[1].split("]")[0]


def test_publish_finishes_is_idempotent_and_month_filter_prunes_partitions(
    spark, tmp_path
):
    results = [
        make_result_row(day="2024-01-31"),
        make_result_row(day="2024-02-01"),
        make_result_row(day=None),
    ]
    source = write_source(tmp_path / "in", tournaments_fact=results, decks_dim=NAMES)
    publish_finishes(spark, source, tmp_path / "out")
    finishes = publish_finishes(spark, source, tmp_path / "out").read("finishes")
    february = finishes.filter(F.col("month") == date(2024, 2, 1))
    assert (finishes.count(), february.count()) == (3, 1)
    assert "month" in _get_partition_filters(february)


def test_read_circuit_prunes_partitions_for_edge_case_names(
    spark, source_folders, tmp_path
):
    output = publish_circuit_reports(spark, source_folders["awkward"], tmp_path)
    for circuit in ("North", "north", "São/Paulo=1", "", None):
        report = read_circuit(output, circuit)
        assert {row.circuit for row in report.collect()} == {circuit}
        assert "circuit_key" in _get_partition_filters(report)
