"""Survey jobs equal their reference SQL on the sf0.01 tables and on odd rows."""

from __future__ import annotations

import pytest

from kiln.plans import survey
from tests.compare import assert_same

CASES = [
    (survey.attribute_map_long, survey.ATTRIBUTE_MAP_LONG_SQL),
    (survey.survey_long, survey.SURVEY_LONG_SQL),
    (survey.survey_long_filled, survey.SURVEY_LONG_FILLED_SQL),
    (survey.survey_answers_long, survey.SURVEY_ANSWERS_LONG_SQL),
    (survey.survey_column_coverage, survey.SURVEY_COLUMN_COVERAGE_SQL),
    (survey.survey_answers_packed, survey.SURVEY_ANSWERS_PACKED_SQL),
    (survey.survey_packed_split, survey.SURVEY_PACKED_SPLIT_SQL),
    (survey.survey_csv_roundtrip, survey.SURVEY_CSV_ROUNDTRIP_SQL),
    (survey.survey_brand_attribute_scores, survey.SURVEY_BRAND_ATTRIBUTE_SCORES_SQL),
    (survey.survey_top_brands_per_attribute, survey.SURVEY_TOP_BRANDS_PER_ATTRIBUTE_SQL),
    (survey.survey_response_completeness, survey.SURVEY_RESPONSE_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_upsert_in_batches_keeps_current_submissions(spark, sf001):
    assert_same(survey.survey_long_upsert(spark, sf001), sf001, survey.SURVEY_LONG_UPSERT_SQL)


def test_upsert_on_odd_rows(spark, odd_dir):
    assert_same(survey.survey_long_upsert(spark, odd_dir, batches=4), odd_dir, survey.SURVEY_LONG_UPSERT_SQL)
