"""Policy jobs equal their reference SQL; the approximate count stays within 5%."""

from __future__ import annotations

import pytest

from kiln.plans import policy
from tests.compare import assert_same, duckdb_rows

CASES = [
    (policy.policy_export_validate, policy.POLICY_EXPORT_VALIDATE_SQL),
    (policy.policy_rows, policy.POLICY_ROWS_SQL),
    (policy.policy_item_users, policy.POLICY_ITEM_USERS_SQL),
    (policy.policy_service_users, policy.POLICY_SERVICE_USERS_SQL),
    (policy.policy_user_services, policy.POLICY_USER_SERVICES_SQL),
    (policy.policy_service_user_counts, policy.POLICY_SERVICE_USER_COUNTS_SQL),
    (policy.policy_user_access_types, policy.POLICY_USER_ACCESS_TYPES_SQL),
    (policy.policy_current_service_users, policy.POLICY_CURRENT_SERVICE_USERS_SQL),
    (policy.policy_allow_deny_conflicts, policy.POLICY_ALLOW_DENY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_distinct_users_approx_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, policy.POLICY_SERVICE_USER_COUNTS_SQL)
    want = dict(exact)
    got = {r["service"]: r["users_approx"] for r in policy.policy_distinct_users_approx(spark, sf001).collect()}
    assert set(got) == set(want)
    for service, n in want.items():
        assert abs(got[service] - n) <= 0.05 * n


def test_pair_history_matches_sql(spark, sf001):
    assert_same(policy.policy_pair_history(spark, sf001), sf001, policy.POLICY_PAIR_HISTORY_SQL)


def test_pair_history_on_odd_rows(spark, odd_dir):
    assert_same(policy.policy_pair_history(spark, odd_dir), odd_dir, policy.POLICY_PAIR_HISTORY_SQL)
