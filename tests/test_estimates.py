"""Check that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import expected, run_duckdb_query, collect_records, tuples
from tillbook.health.jobs import approx_statement_percentiles
from tillbook.quality import jobs
from tillbook.reports.jobs import approx_product_reach


@pytest.fixture(params=["large_shop", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def read_column_values(source: str, table: str, column: str) -> list:
    return (
        run_duckdb_query(source, f"SELECT {column} FROM {table}").column(0).to_pylist()
    )


def is_percentile(value, ordered: list, percent: float) -> bool:
    """Return whether the value occurs in the sorted list within 0.5 points of the given percentile."""
    start_rank = bisect_left(ordered, value)
    end_rank = bisect_right(ordered, value)
    min_rank, max_rank = (
        (percent + margin) / 100 * len(ordered) for margin in (-0.5, 0.5)
    )
    return start_rank < end_rank and start_rank <= max_rank and end_rank >= min_rank


def test_distinct_counts(spark, source):
    exact_stats = {
        (r["table_name"], r["column_name"]): r
        for r in collect_records(expected("column_stats", source))
    }
    estimates = tuples(jobs.approx_distinct_counts(spark, source))
    assert len(estimates) == len(exact_stats)
    for table, column, non_null_count, estimate in estimates:
        column_stats = exact_stats[table, column]
        assert (
            estimate
            <= non_null_count
            == column_stats["row_count"] - column_stats["null_count"]
        )
        assert estimate == pytest.approx(column_stats["distinct_count"], rel=0.03)


def test_histograms(spark, source):
    histograms = defaultdict(dict)
    for table, column, percentile, value in tuples(
        jobs.approx_column_histograms(spark, source)
    ):
        histograms[table, column][percentile] = value
    assert len(histograms) == 6
    for column, bounds_by_percentile in histograms.items():
        sorted_values = sorted(
            value for value in read_column_values(source, *column) if value is not None
        )
        bounds = [bounds_by_percentile[percentile] for percentile in range(101)]
        assert bounds == sorted(bounds)
        assert (bounds[0], bounds[100]) == (sorted_values[0], sorted_values[-1])
        assert all(
            is_percentile(bound, sorted_values, percentile)
            for percentile, bound in enumerate(bounds)
        )


def test_common_values(spark, source):
    estimates_by_column = defaultdict(dict)
    for table, column, value, estimate in tuples(
        jobs.approx_common_values(spark, source)
    ):
        estimates_by_column[table, column][value] = estimate
    for spec, columns in jobs.JOIN_AND_GROUP_KEYS.items():
        for column in columns:
            values, estimated_counts = (
                read_column_values(source, spec.stored_as, column),
                estimates_by_column[spec.stored_as, column],
            )
            exact_counts = Counter(str(value) for value in values if value is not None)
            assert {
                value for value, n in exact_counts.items() if n >= 0.01 * len(values)
            } <= set(estimated_counts)
            for value, estimate in estimated_counts.items():
                assert exact_counts[value] >= 0.005 * len(values)
                assert abs(estimate - exact_counts[value]) <= 0.001 * len(values)


def test_product_reach(spark, source):
    sql = """
        SELECT product_id, coalesce(year::VARCHAR, 'all'),
               sum(quantity), count(DISTINCT customer_id)
        FROM (SELECT *, year(order_date) AS year FROM shop_orders WHERE order_date IS NOT NULL)
        JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
        GROUP BY product_id, ROLLUP (year)
    """
    exact = sorted(tuples(run_duckdb_query(source, sql)))
    estimated = sorted(tuples(approx_product_reach(spark, source)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.04
    )


def test_statement_percentiles(spark, source):
    sql = """
        SELECT query_text, list(exec_ms ORDER BY exec_ms)
        FROM (SELECT DISTINCT * FROM statement_log)
        WHERE exec_ms IS NOT NULL AND NOT regexp_matches(query_text, '(?s)pg.stat') GROUP BY ALL
    """
    durations_by_query = dict(tuples(run_duckdb_query(source, sql)))
    estimates = tuples(approx_statement_percentiles(spark, source))
    assert {row[0]: row[1] for row in estimates} == {
        query: len(ms) for query, ms in durations_by_query.items()
    }
    for query, _, *percentiles in estimates:
        assert all(
            map(
                is_percentile,
                percentiles,
                [durations_by_query[query]] * 3,
                (50, 95, 99),
            )
        )
