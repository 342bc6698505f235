"""Check that every query expressible in SQL matches its DuckDB reference query."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.plans import (
    houses,
    houses_sql,
    loads,
    loads_sql,
    passengers,
    passengers_sql,
)
from tests.support import assert_same_rows, run_sql

QUERIES = {
    loads.build_roster: loads_sql.MONITORED_ORGS,
    loads.invalid_tax_ids: loads_sql.INVALID_TAX_IDS,
    loads.match_index_to_roster: loads_sql.MATCHED_INDEX,
    loads.latest_filing_per_period: loads_sql.LATEST_PER_PERIOD,
    loads.roster_filing_coverage: loads_sql.FILING_COVERAGE,
    loads.fetch_api_documents: loads_sql.RESPONSE_OUTCOMES,
    loads.recent_api_filings: loads_sql.RECENT_API_FILINGS,
    loads.load_api_filings: loads_sql.LOADED_API_FILINGS,
    loads.catch_up_api_load: loads_sql.CAUGHT_UP_API_FILINGS,
    houses.missing_value_profile: houses_sql.MISSING_VALUE_PROFILE,
    houses.drop_sparse_columns: houses_sql.SPARSE_COLUMN_REPORT,
    houses.profile_columns: houses_sql.COLUMN_PROFILES,
    houses.column_medians: houses_sql.COLUMN_MEDIANS,
    houses.category_levels: houses_sql.CATEGORY_LEVELS,
    houses.correlation_matrix: houses_sql.CORRELATION_MATRIX,
    houses.top_correlated_features: houses_sql.TOP_CORRELATED,
    houses.exclude_outlier_rows: houses_sql.HOUSES_WITHOUT_OUTLIERS,
    houses.houses_to_long: houses_sql.FILLED_CELLS,
    houses.fill_house_defaults: houses_sql.FILLED_DEFAULTS,
    houses.encode_house_scales: houses_sql.ENCODED_SCALES,
    houses.coarsen_house_grades: houses_sql.COARSE_GRADES,
    houses.house_features: houses_sql.NONZERO_FEATURES,
    houses.label_encode_houses: houses_sql.LABEL_CODES,
    houses.regression_metrics: houses_sql.BASELINE_ERRORS,
    passengers.survival_correlations: passengers_sql.SURVIVAL_CORRELATIONS,
    passengers.group_medians: passengers_sql.CLASS_MEDIANS,
    passengers.title_counts: passengers_sql.TITLE_COUNTS,
    passengers.passenger_flags: passengers_sql.CANDIDATE_FLAGS,
    passengers.bin_fare_quartiles: passengers_sql.FARE_QUARTILES,
    passengers.prepare_passengers: passengers_sql.PREPARED_PASSENGERS,
    passengers.survival_boosting_features: passengers_sql.BOOSTING_FEATURES,
    passengers.sparse_passenger_features: passengers_sql.SPARSE_FEATURES,
    passengers.survival_network_features: passengers_sql.NETWORK_FEATURES,
    passengers.normalize_feature_rows: passengers_sql.NORMALIZED_FEATURES,
}


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, QUERIES[query])
    actual = query(spark, data_dir)
    assert expected.num_rows > 0
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(actual, expected.to_pylist())
