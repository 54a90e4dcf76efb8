"""Jobs against their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from grainsilo.plans import analysis, balances, cleaning, hierarchy, modeling, reporting, revisions
from tests.conftest import assert_same_rows, duck

CASES = [
    (cleaning.trim_strings, cleaning.TRIM_STRINGS_SQL),
    (cleaning.drop_duplicate_rows, cleaning.DROP_DUPLICATE_ROWS_SQL),
    (cleaning.drop_rows_with_nulls, cleaning.DROP_ROWS_WITH_NULLS_SQL),
    (cleaning.drop_nulls_in_key_columns, cleaning.DROP_NULLS_IN_KEY_COLUMNS_SQL),
    (cleaning.cast_amount_and_year, cleaning.CAST_AMOUNT_AND_YEAR_SQL),
    (cleaning.quarantine_unparsable_amounts, cleaning.QUARANTINE_UNPARSABLE_AMOUNTS_SQL),
    (cleaning.clean_observations, cleaning.CLEAN_OBSERVATIONS_SQL),
    (cleaning.cleaned_row_count, cleaning.CLEANED_ROW_COUNT_SQL),
    (cleaning.preview_first_rows, cleaning.PREVIEW_FIRST_ROWS_SQL),
    (cleaning.iqr_fences_exact, cleaning.IQR_FENCES_EXACT_SQL),
    (cleaning.amount_text_profile, cleaning.AMOUNT_TEXT_PROFILE_SQL),
    (cleaning.null_profile, cleaning.NULL_PROFILE_SQL),
    (cleaning.duplicate_row_report, cleaning.DUPLICATE_ROW_REPORT_SQL),
    (cleaning.mixed_unit_series, cleaning.MIXED_UNIT_SERIES_SQL),
    (analysis.commodity_filter, analysis.COMMODITY_FILTER_SQL),
    (analysis.price_series, analysis.PRICE_SERIES_SQL),
    (analysis.production_series, analysis.PRODUCTION_SERIES_SQL),
    (analysis.classify_attributes, analysis.CLASSIFY_ATTRIBUTES_SQL),
    (analysis.category_totals, analysis.CATEGORY_TOTALS_SQL),
    (analysis.production_demand_pivot, analysis.PRODUCTION_DEMAND_PIVOT_SQL),
    (analysis.scoped_balance_pivot, analysis.SCOPED_BALANCE_PIVOT_SQL),
    (analysis.production_trends_exact_cuts, analysis.PRODUCTION_TRENDS_EXACT_CUTS_SQL),
    (modeling.price_training_set, modeling.PRICE_TRAINING_SET_SQL),
    (modeling.forecast_grid, modeling.FORECAST_GRID_SQL),
    (modeling.demand_training_set, modeling.DEMAND_TRAINING_SET_SQL),
    (reporting.standin_price_forecast, reporting.STANDIN_PRICE_FORECAST_SQL),
    (reporting.observed_price_seasonality, reporting.OBSERVED_PRICE_SEASONALITY_SQL),
    (reporting.price_trend_summary, reporting.PRICE_TREND_SUMMARY_SQL),
    (reporting.price_seasonality, reporting.PRICE_SEASONALITY_SQL),
    (reporting.monthly_average_price, reporting.MONTHLY_AVERAGE_PRICE_SQL),
    (reporting.standin_demand_predictions, reporting.STANDIN_DEMAND_PREDICTIONS_SQL),
    (reporting.production_vs_demand, reporting.PRODUCTION_VS_DEMAND_SQL),
    (reporting.stacked_predicted_demand, reporting.STACKED_PREDICTED_DEMAND_SQL),
    (reporting.actual_vs_predicted, reporting.ACTUAL_VS_PREDICTED_SQL),
    (reporting.regression_metrics_standin, reporting.REGRESSION_METRICS_STANDIN_SQL),
    (reporting.classification_metrics_standin, reporting.CLASSIFICATION_METRICS_STANDIN_SQL),
    (reporting.production_share, reporting.PRODUCTION_SHARE_SQL),
    (reporting.average_production_trend, reporting.AVERAGE_PRODUCTION_TREND_SQL),
    (reporting.band_frequency, reporting.BAND_FREQUENCY_SQL),
    (reporting.cyclical_month_encoding, reporting.CYCLICAL_MONTH_ENCODING_SQL),
    (reporting.alphabetical_codes, reporting.ALPHABETICAL_CODES_SQL),
    (reporting.frequency_index, reporting.FREQUENCY_INDEX_SQL),
    (revisions.upsert_latest_statistics, revisions.UPSERT_LATEST_STATISTICS_SQL),
    (revisions.revision_history, revisions.REVISION_HISTORY_SQL),
    (revisions.world_total_consistency, revisions.WORLD_TOTAL_CONSISTENCY_SQL),
    (revisions.national_balance_latest, revisions.NATIONAL_BALANCE_LATEST_SQL),
    (hierarchy.dimension_text_mismatches, hierarchy.DIMENSION_TEXT_MISMATCHES_SQL),
    (hierarchy.orphan_ids, hierarchy.ORPHAN_IDS_SQL),
    (balances.suspect_figures, balances.SUSPECT_FIGURES_SQL),
    (balances.production_outlook, balances.PRODUCTION_OUTLOOK_SQL),
    (revisions.statistic_validity, revisions.STATISTIC_VALIDITY_SQL),
    (balances.normalised_statistics, balances.NORMALISED_STATISTICS_SQL),
    (balances.supply_and_use, balances.SUPPLY_AND_USE_SQL),
    (balances.yield_trend, balances.YIELD_TREND_SQL),
    (balances.unit_normalised_balance, balances.UNIT_NORMALISED_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_job_matches_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same_rows(job(spark, base), duck(base, sql))
