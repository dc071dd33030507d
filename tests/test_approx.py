"""Approximate summaries stay within their error bounds of exact answers."""

import os

from loanlens.plans import approx
from tests.oracle import duckdb_rows

VALID = """credit_score BETWEEN 301 AND 850 AND number_of_units < 5 AND dti <> 999
AND first_time_homebuyer_flag IS DISTINCT FROM '9' AND occupancy_status IS DISTINCT FROM '9'
AND channel IS DISTINCT FROM '9' AND loan_purpose IS DISTINCT FROM '9'"""


def _rank_ok(values: list[int], v: int, q: float) -> bool:
    """Some rank of v among the sorted values lies within 1% of n from q*n."""
    n = len(values)
    lo = sum(x < v for x in values)
    hi = sum(x <= v for x in values)
    return lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_score_quantiles_within_rank_error(spark, sf_mid):
    rows = duckdb_rows(sf_mid, f"SELECT loan_purpose, credit_score FROM loan_origination WHERE {VALID}")
    by_purpose: dict = {}
    for p, s in rows:
        by_purpose.setdefault(p, []).append(s)
    got = approx.approx_credit_score_quantiles(spark, sf_mid).collect()
    assert {r["loan_purpose"] for r in got} == set(by_purpose)
    for r in got:
        assert _rank_ok(sorted(by_purpose[r["loan_purpose"]]), r["score"], r["q"])


def test_distinct_loans_within_five_percent(spark, sf_mid):
    exact = dict(duckdb_rows(sf_mid, "SELECT monthly_reporting_period, COUNT(DISTINCT loan_sequence_number) FROM monthly_performance GROUP BY 1"))
    got = {r[0]: r[1] for r in approx.approx_distinct_loans_per_month(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_servicers_respect_share_bounds(spark, sf_mid):
    sql = """
    WITH latest AS (
      SELECT loan_sequence_number, servicer_name FROM loan_origination
      QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_sequence_number ORDER BY delivered_at DESC) = 1
    )
    SELECT COALESCE(upper(trim(l.servicer_name)), 'UNKNOWN') AS servicer, COUNT(*) AS n
    FROM monthly_performance p LEFT JOIN latest l ON p.loan_sequence_number = l.loan_sequence_number
    GROUP BY 1
    """
    exact = dict(duckdb_rows(sf_mid, sql))
    total = sum(exact.values())
    got = {r[0]: r[1] for r in approx.approx_top_servicers_by_records(spark, sf_mid).collect()}
    for s, n in exact.items():
        if n >= 0.05 * total:
            assert s in got
        if n < 0.04 * total:
            assert s not in got
    assert all(abs(got[s] - exact[s]) <= 0.01 * total for s in got)
    assert os.path.isdir(sf_mid)
