"""Check streaming table contents between micro-batches and after failures around a commit."""

from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    index_by_key,
    configured,
    make_result_row,
    make_df,
    collect_rows,
    write_table,
)
from topcut.sources.outputs import OutputFolder
from topcut.sources.schemas import CORRECTIONS, DECKS, RESULTS
from topcut.sources.scratch import materialize
from topcut.streaming import careers, landing, performance
from topcut.streaming.replay import replay


class FailsBeforeCommit(OutputFolder):
    """Fails after a batch's files are written but before they are published."""

    @contextmanager
    def commit(self):
        with super().commit() as commit:
            yield commit
            raise InterruptedError


class FailsAfterCommit(OutputFolder):
    """Fails after a batch is published but before Spark checkpoints it, forcing a retry."""

    @contextmanager
    def commit(self):
        with super().commit() as commit:
            yield commit
        raise InterruptedError


@pytest.fixture
def decks(spark):
    return make_df(spark, DECKS, [(1, "Alpha"), (2, "Bravo"), (3, None)])


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that writes input rows and runs a job, injecting any ``failures`` first."""
    input_dir, file_ids = tmp_path / "inbox", count()

    def write_and_run(run_stream, rows, table=RESULTS, failures=()):
        write_table(input_dir / f"{next(file_ids)}.parquet", table, rows)
        for failing_output_cls in failures:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_stream(input_dir, failing_output_cls(spark, output.path))
        run_stream(input_dir, output)

    return write_and_run


COMMIT_FAILURES = (FailsBeforeCommit, FailsAfterCommit)


def test_report_recategorizes_decks_absent_from_batch(deliver, output, decks):
    run_stream = partial(performance.follow_report, decks=decks)

    def read_report():
        report_df = output.read(performance.LIVE_REPORT)
        return index_by_key(report_df.select("deck", "appearances", "category"))

    deliver(run_stream, [make_result_row(1), make_result_row(1), make_result_row(2)])
    assert read_report() == {"alpha": (2, "TOPPERS")}
    deliver(run_stream, [make_result_row(2)] * 2, failures=COMMIT_FAILURES)
    deliver(run_stream, [make_result_row(2)])
    assert read_report() == {"alpha": (2, "HIDDEN GEMS"), "bravo": (4, "TOPPERS")}


def test_untimely_results_are_quarantined_and_weekly_metrics_accumulate(
    deliver, output, decks
):
    run_stream = partial(performance.follow_weeks, decks=decks)
    untimely_rows = [
        make_result_row(loaded="2024-01-21"),
        make_result_row(loaded="2024-01-05"),
        make_result_row(99, day=None),
    ]
    deliver(
        run_stream, [make_result_row(1, 1, loaded="2024-01-20 23:59"), untimely_rows[0]]
    )
    deliver(
        run_stream,
        [make_result_row(1, 9, loaded="2024-01-06"), *untimely_rows[1:]],
        failures=[FailsAfterCommit],
    )
    metrics_df = output.read(performance.WEEKLY_METRICS)
    assert collect_rows(metrics_df) == [(date(2024, 1, 1), "Alpha", 2, 1, 50.0)]
    assert_same_rows(output.read(performance.UNTIMELY_RESULTS), untimely_rows)


def test_duplicates_are_dropped_regardless_of_lateness(deliver, output):
    finishes = [
        make_result_row(),
        make_result_row(None, None, None, tournament=None, player=None),
    ]
    late_rows = [
        (*row[:5], datetime(2030, 1, 1))
        for row in (*finishes, make_result_row(position=2))
    ]
    deliver(landing.follow_finishes, finishes)
    deliver(landing.follow_finishes, late_rows, failures=COMMIT_FAILURES)
    landed_df = output.read(landing.DISTINCT_FINISHES).drop("quarter")
    assert_same_rows(landed_df, [*finishes, late_rows[-1]])


def test_late_row_duplicate_lookup_pushes_down_date_filter_and_avoids_shuffle(spark):
    finishes_df = make_df(
        spark,
        RESULTS,
        [make_result_row(player=n, day=f"2024-01-0{n}") for n in range(1, 9)],
    )
    landed_df = materialize(
        finishes_df.withColumn("quarter", F.lit("2024-01-01")), ["quarter"]
    )
    duplicates_df = landing.find_landed_duplicates(
        landed_df, materialize(landed_df.filter("player_id = 6"))
    )
    assert [row.player_id for row in duplicates_df.collect()] == [6]
    plan = duplicates_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(date,2024-01-06)" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("rows_per_delivery", [16, 1000])
def test_streaming_matches_batch_regardless_of_file_order(
    spark, decks, rows_per_delivery
):
    rows = [
        make_result_row(n % 4, player=n % 10, loaded=f"2024-01-01 00:{n:02d}")
        for n in range(60)
    ]
    results_df = make_df(spark, RESULTS, reversed(rows))

    def run_streams(input_dir, output):
        careers.follow_qualifiers(input_dir, output, decks)
        landing.follow_finishes(input_dir, output)

    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        output = replay(results_df, "loaded_at", run_streams, rows_per_delivery)
    assert output.marks()[careers.ANNOUNCEMENTS] + 1 == (
        4 if rows_per_delivery == 16 else 3
    )
    assert_same_rows(output.read(landing.DISTINCT_FINISHES).drop("quarter"), rows[:20])
    assert_same_rows(
        output.read(careers.ANNOUNCEMENTS).drop("deck"),
        [
            (name, rows[deck_id][5], rows[deck_id + 4][5])
            for deck_id, name in collect_rows(decks)
        ],
    )


def test_stale_upsert_does_not_restore_deleted_finish(deliver, output):
    def make_correction(correction_id, kind, day):
        return correction_id, 1, 1, kind, 5, 1, date(2024, 1, 6), datetime(2024, 2, day)

    run_stream = landing.follow_corrections
    review_row = make_correction(3, "review", 9)
    deliver(run_stream, [make_correction(1, "delete", 2), review_row], CORRECTIONS)
    deliver(
        run_stream,
        [make_correction(2, "upsert", 1), review_row],
        CORRECTIONS,
        COMMIT_FAILURES,
    )
    active_df = output.read(landing.ACTIVE_CORRECTIONS)
    assert collect_rows(active_df) == [
        (1, 1, 1, True, None, None, None, datetime(2024, 2, 2))
    ]
    assert [
        row.kind for row in output.read(landing.REJECTED_CORRECTIONS).collect()
    ] == ["review"]


def test_deck_is_announced_once_when_second_result_arrives(deliver, output, decks):
    run_stream = partial(careers.follow_qualifiers, decks=decks)
    first_ts = datetime(2024, 1, 7)
    second_ts = datetime(2029, 1, 1)
    deliver(run_stream, [make_result_row(1), make_result_row(1), make_result_row(3)])
    announced = [("Alpha", "alpha", first_ts, first_ts)]
    assert_same_rows(output.read(careers.ANNOUNCEMENTS), announced)
    deliver(
        run_stream,
        [make_result_row(deck_id, loaded="2029-01-01") for deck_id in (1, 2, 3)],
        failures=COMMIT_FAILURES,
    )
    assert_same_rows(
        output.read(careers.ANNOUNCEMENTS),
        [*announced, (None, None, first_ts, second_ts)],
    )


def test_late_result_merges_two_runs(deliver, output, decks):
    run_stream = partial(careers.follow_runs, decks=decks)
    deliver(
        run_stream,
        [
            make_result_row(3, 1, "2024-01-01"),
            make_result_row(3, 9, "2024-01-30"),
            make_result_row(2),
        ],
    )
    assert output.read(careers.RUNS).count() == 3
    deliver(
        run_stream, [make_result_row(3, 1, "2024-01-29")], failures=[FailsAfterCommit]
    )
    assert index_by_key(output.read(careers.RUNS)) == {
        None: (date(2024, 1, 1), date(2024, 1, 30), 3, 2),
        "Bravo": (date(2024, 1, 6), date(2024, 1, 6), 1, 1),
    }


def test_replay_delivers_rows_exactly_once_in_order(spark):
    rows = [
        make_result_row(loaded=f"2024-01-{day:02d}")
        for day in range(1, 13)
        for _ in range(2)
    ]
    snapshots = []
    replay(
        make_df(spark, RESULTS, reversed(rows)),
        "loaded_at",
        lambda input_dir, _: snapshots.append(
            collect_rows(spark.read.parquet(input_dir, recursiveFileLookup=True))
        ),
    )
    assert [sorted(snapshot) for snapshot in snapshots] == [rows[:8], rows[:16], rows]
