"""Registry of the queries that can be run on a source folder, by subject and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topcut.models import (
    effects,
    elo,
    eras,
    forecast,
    name_matching,
    prediction,
    recommendations,
    segments,
    shrinkage,
    strength,
)
from topcut.plans.audits import quality, spellings, standings
from topcut.plans.breakdowns import circuits, cleaned, periods, players, sensitivity
from topcut.plans.dashboard import chart, finishes, refresh, report, steps
from topcut.plans.estimates import bootstrap, preview, sketches
from topcut.plans.loading import (
    corrections,
    deck_ids,
    history,
    incremental,
    nightly,
    refined,
    sheets,
)
from topcut.plans.records import confidence, positions
from topcut.plans.relations import families, head_to_head, similarity, switches
from topcut.plans.trends import form, months
from topcut.streaming import careers, landing, performance

Query = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_SUBJECT: dict[str, tuple[Query, ...]] = {
    "dashboard": (
        report.deck_stats,
        report.deck_performance,
        report.category_filter,
        chart.scatter_points,
        chart.scatter_density,
        chart.quadrant_lines,
        finishes.deck_finishes_table,
        refresh.dashboard_refresh,
        steps.scan_results,
        steps.scan_decks,
        steps.top_cut_flag,
        steps.lower_deck_name,
        steps.join_results_decks,
        steps.appearance_count,
        steps.top_cut_count,
        steps.first_last_seen,
        steps.percent_ratio,
        steps.round_rate,
        steps.top_cut_rate,
        steps.min_support,
        steps.mean_appearances,
        steps.attach_mean,
        steps.quadrant_category,
        steps.report_projection,
        steps.lowercase_columns,
        steps.sort_report,
        steps.marker_size,
        steps.tooltip_text,
        steps.category_style,
    ),
    "loading": (
        corrections.result_corrections_merge,
        corrections.correction_impact,
        deck_ids.decks_dim_upsert,
        incremental.deck_stats_incremental,
        refined.refined_tables_load,
        sheets.sheet_rows_validation,
        history.finish_history_table,
        nightly.nightly_refresh,
    ),
    "audits": (
        quality.source_quality_report,
        quality.report_reconciliation,
        quality.deck_key_audit,
        spellings.deck_name_variants,
        spellings.deck_name_typo_pairs,
        standings.standings_audit,
        standings.late_results_profile,
    ),
    "breakdowns": (
        circuits.deck_performance_by_circuit,
        circuits.conversion_cube,
        cleaned.deck_performance_cleaned,
        periods.deck_performance_by_season,
        periods.deck_performance_history,
        periods.category_transitions,
        players.player_performance,
        sensitivity.threshold_sensitivity,
    ),
    "trends": (
        form.weekly_deck_share,
        form.rolling_top_rate,
        form.deck_risers_fallers,
        months.monthly_top_decks,
        months.field_diversity,
        months.deck_cohort_retention,
    ),
    "records": (
        confidence.top_rate_confidence,
        confidence.deck_player_dependence,
        positions.deck_position_profile,
        positions.field_size_adjusted_conversion,
    ),
    "relations": (
        families.deck_alias_families,
        families.deck_family_performance,
        head_to_head.deck_head_to_head,
        similarity.similar_decks_by_players,
        switches.deck_switch_flows,
        switches.deck_switch_rank,
    ),
    "estimates": (
        bootstrap.top_rate_bootstrap,
        preview.sampled_deck_preview,
        sketches.approx_deck_reach,
        sketches.approx_finish_quantiles,
        sketches.approx_popular_decks,
    ),
    "streaming": (
        careers.stream_deck_qualified,
        careers.stream_deck_runs,
        landing.stream_results_dedup,
        landing.stream_corrections_upsert,
        performance.stream_deck_performance,
        performance.stream_weekly_conversion,
    ),
    "models": (
        effects.deck_effect_net_of_players,
        elo.player_elo_ratings,
        eras.field_shift_detection,
        forecast.deck_appearances_forecast,
        name_matching.deck_name_resolution,
        prediction.top_cut_prediction,
        recommendations.deck_recommendations,
        segments.deck_segments,
        shrinkage.shrunk_top_rate,
        strength.deck_strength_ratings,
    ),
}

QUERIES = {
    query.__name__: query
    for queries in QUERIES_BY_SUBJECT.values()
    for query in queries
}
