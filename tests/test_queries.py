"""Tests for every catalog query against its SQL or Python reference, and on empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from demandcast.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import plain_queries, restaurant
from tests.support.catalog import QUERIES, SQL_DEFINITIONS
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def folders(odd_tables, tmp_path_factory):
    weight_tables = {
        name: restaurant.TABLES[name] for name in ("model_weights", "network_weights")
    }
    empty_tables_dir = write_tables(tmp_path_factory.mktemp("empty"), **weight_tables)
    synthetic_dirs = {"odd": odd_tables, "empty": empty_tables_dir}
    sample_root = os.environ.get("TEST_DATA_DIR")
    return synthetic_dirs | (
        {"sample": os.path.join(sample_root, "sf0.001")} if sample_root else {}
    )


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures keyed by (query, dataset). Small jobs mostly wait, so they run concurrently."""
    required_keys = {}
    for item in request.session.items:
        if item.module is request.module and "results" in item.fixturenames:
            query_name, dataset = item.callspec.params[
                "name"
            ], item.callspec.params.get("data")
            required_keys |= dict.fromkeys(
                [(query_name, dataset)]
                if dataset
                else [(query_name, "empty"), (query_name, "odd")]
            )

    def run_query(query_name, dataset):
        return QUERIES[query_name](spark, folders[dataset]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            key: pool.submit(run_query, *key)
            for key in required_keys
            if key[1] in folders
        }
        pool.shutdown(cancel_futures=True)


def columns(arrow_table):
    """Return (name, type) pairs, using a list's element type to ignore its child field name."""
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in arrow_table.schema
    ]


def to_sorted_pandas(arrow_table):
    exact_cols = [
        field.name
        for field in arrow_table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    level_cols = [
        name for name in ("quantile_level", "alpha") if name in arrow_table.column_names
    ]
    return arrow_table.to_pandas().sort_values(
        exact_cols[:1] + level_cols + exact_cols[1:], ignore_index=True
    )


@pytest.mark.parametrize("data", ["odd", "sample"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_its_sql_definition(results, folders, name, data):
    if data not in folders:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(folders[data], table)}'"
            )
        expected = conn.sql(SQL_DEFINITIONS[name]).to_arrow_table()
    result = results[name, data].result()
    assert expected.num_rows or data == "sample"
    assert columns(result) == columns(expected)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(result), to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def test_synthetic_tables_cover_boundary_cases():
    lengths = {len(counts) for _, counts in plain_queries.SERIES.values()}
    assert {1, 29, 30, 37, 59, 60} <= lengths
    forecasts_with_actuals = list(
        plain_queries.pair_with_actuals(plain_queries.FORECASTS_WITH_BANDS)
    )
    assert {row["lead"] for row in plain_queries.FORECASTS_WITH_BANDS} > {
        row["lead"] for row, _ in forecasts_with_actuals
    }
    assert any(row["p10"] == actual for row, actual in forecasts_with_actuals)
    assert any(row["p90"] == actual for row, actual in forecasts_with_actuals)
    ranking_keys = [
        (date, value) for date, _, _, value, _ in plain_queries.top_menus_per_day()
    ]
    assert len(set(ranking_keys)) < len(ranking_keys)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_and_preserves_schema(results, name):
    result = results[name, "empty"].result()
    assert result.num_rows == 0
    assert columns(result) == columns(results[name, "odd"].result())
