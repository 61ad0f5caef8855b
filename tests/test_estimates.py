"""Tests that approximate queries stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from starboard.plans import estimates, estimates_sql
from tests.support import assert_matches_sql, collect_rows, run_sql


def test_applicant_reach_is_within_five_percent(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in collect_rows(run_sql(estimates_sql.EXACT_APPLICANT_REACH, data_dir))
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_applicant_reach(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - reach) <= max(0.05 * reach, 2)
        for group, reach in exact.items()
    )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = dict(collect_rows(run_sql(estimates_sql.SORTED_APPLY_DELAYS, data_dir)))
    estimated = collect_rows(estimates.approx_apply_delay_quantiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for sector, n_rows, min_delay, max_delay, *quantiles in estimated:
        delays = exact[sector]
        assert (n_rows, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            assert delay in delays
            assert bisect_left(delays, delay) / n_rows <= probability + 0.005
            assert bisect_right(delays, delay) / n_rows >= probability - 0.005


def test_hot_keys_are_found_and_counted_exactly(spark, data_dir):
    assert_matches_sql(
        estimates.approx_hot_keys(spark, data_dir),
        estimates_sql.EXACT_HOT_KEYS,
        data_dir,
    )
