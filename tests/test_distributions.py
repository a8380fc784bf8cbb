"""Tests that sketches approximate exact results and gamma fits maximize the likelihood."""

import math

import numpy as np
import pytest

from churnledger.operators.usage_statistics import MEASURES, fit_gamma_distributions
from churnledger.queries import distributions
from churnledger.queries.common_sql import USAGE_SQL
from tests.support import customers, connect_duckdb, usage


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_measure_values(folder, condition):
    groups = {}
    for measure in MEASURES:
        sql = f"""
            SELECT contract, list({measure}) FROM ({USAGE_SQL}) JOIN subscribers USING (customer_id)
            WHERE {measure} {condition} AND (is_billing_event OR '{measure}' <> 'days_to_pay') GROUP BY contract"""
        groups |= {
            (contract, measure): np.array(values)
            for contract, values in connect_duckdb(folder).sql(sql).fetchall()
        }
    return groups


def assert_is_gamma_mle(values, shape, scale):
    step = shape * 1e-5
    digamma = (math.lgamma(shape + step) - math.lgamma(shape - step)) / (2 * step)
    assert shape * scale == pytest.approx(values.mean(), rel=1e-9)
    assert math.log(shape) - digamma == pytest.approx(
        math.log(values.mean()) - np.log(values).mean(), rel=1e-6
    )


def test_approx_active_customer_counts_are_within_five_percent(spark, folder):
    sql = f"""
        WITH active AS (SELECT DISTINCT customer_id, event_date FROM ({USAGE_SQL}))
        SELECT t, count(DISTINCT customer_id) FILTER (event_date = t),
            count(DISTINCT customer_id) FILTER (event_date >= t - 29), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT event_date AS t FROM active) JOIN active ON event_date BETWEEN t - 90 AND t
        GROUP BY t ORDER BY t"""
    estimates = sorted(distributions.approx_active_customers(spark, folder).collect())
    for estimate, exact in zip(
        estimates, connect_duckdb(folder).sql(sql).fetchall(), strict=True
    ):
        assert estimate[0] == exact[0] and estimate[1:] == pytest.approx(
            exact[1:], rel=0.05
        )


def test_heavy_hitter_accounts_match_exact_counts(spark, folder):
    sql = """
        SELECT customer_id, count(*) AS n, sum(count(*)) OVER () AS total FROM usage_events
        GROUP BY customer_id QUALIFY n >= 0.009 * total"""
    exact = connect_duckdb(folder).sql(sql).fetchall()
    assert sorted(
        distributions.approx_heavy_accounts(spark, folder).collect()
    ) == sorted(exact)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = load_measure_values(folder, "IS NOT NULL")
    estimates = distributions.approx_usage_quantiles(spark, folder).collect()
    assert {row[:2]: row.n_values for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimates:
        values = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.002
                <= quantile
                <= (values <= estimate).mean() + 0.002
            )


def test_gamma_fits_per_contract(spark, folder):
    groups = load_measure_values(folder, "> 0")
    fits = distributions.usage_distribution_fit(spark, folder).collect()
    assert {row[:2]: row.n_values for row in fits} == {
        key: len(values) for key, values in groups.items()
    }
    for row in fits:
        assert_is_gamma_mle(groups[row[:2]], row.gamma_shape, row.gamma_scale)


@pytest.mark.parametrize(
    "values", [[1e-200, 1.0], [0.001, 1.0, 1000.0], [1.0, 5.0], [100.0, 110.0]]
)
def test_gamma_fit_handles_extreme_shapes_and_constant_values(spark, values):
    usage_df = usage(spark, *(("A", None, value, 0.1, False, 3) for value in values))
    data_fit, voice_fit = (
        fit_gamma_distributions(usage_df, customers(spark, A={}))
        .orderBy("measure_name")
        .collect()
    )
    assert_is_gamma_mle(np.array(values), data_fit.gamma_shape, data_fit.gamma_scale)
    assert voice_fit[2:] == (len(values), None, None)
