"""Which submission of a respondent counts, and the model built on them.

All responses here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from kiln.plans import survey, survey_drivers
from tests.compare import assert_same, duckdb_rows
from tests.test_survey_rules import survey_folder


def test_ties_go_by_text_then_by_answers(spark):
    submissions = [
        # response_id, end_date, b_1, a_1, comment
        ("later", "2024-01-02 10:00:00", "1", "1", "kept"), ("later", "1/1/2024 23:59", "5", "5", ""),
        ("text", "1/2/2024 10:00", "9", "9", ""), ("text", "2024-01-02 10:00:00", "1", "1", "kept"),
        ("answers", "2024-01-02 10:00:00", "9", "1", ""), ("answers", "2024-01-02 10:00:00", "1", "2", "kept"),
        ("null answer", "x", "9", None, ""), ("null answer", "x", None, "", "kept"),
        ("unreadable", "soon", "1", "1", ""), ("unreadable", "1/1/1999 1:00", "1", "1", "kept"),
        ("null date", None, "9", "9", ""), ("null date", "", "1", "1", "kept"),
        ("repeat", "2024-01-02 10:00:00", "1", "1", "kept"), ("repeat", "2024-01-02 10:00:00", "1", "1", "kept"),
        ("single", None, None, None, "kept"),
    ]
    random.Random(3).shuffle(submissions)
    names = ["response_id", "end_date", "b_1", "a_1", "comment"]
    folder = survey_folder({"attribute": ["x"]}, dict(zip(names, map(list, zip(*submissions)))))
    kept = survey.current_submissions(survey.responses_table(spark, folder), ["b_1", "a_1"])
    assert kept.columns == names
    rows = kept.collect()
    assert {r.comment for r in rows} == {"kept"} and sorted(r.response_id for r in rows) == sorted({s[0] for s in submissions})


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_upsert_and_scores_equal_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(survey.survey_long_upsert(spark, data_dir), data_dir, survey.SURVEY_LONG_UPSERT_SQL)
    assert_same(survey.survey_brand_attribute_scores(spark, data_dir), data_dir, survey.SURVEY_BRAND_ATTRIBUTE_SCORES_SQL)


def test_drivers_equal_a_plain_fit(spark, sf001):
    answers = defaultdict(dict)
    for respondent, _, brand, attribute, value in duckdb_rows(sf001, survey.SURVEY_LONG_UPSERT_SQL)[1]:
        text = (value or "").strip("".join(map(chr, range(33))))
        if text in ("1", "2", "3", "4", "5"):
            answers[respondent, brand][attribute] = int(text)
    attributes = [r[0] for r in duckdb_rows(sf001, "SELECT attribute FROM attribute_map")[1]]
    others = [a for a in attributes if a != survey_drivers.EXPLAINED]
    whole = [a for a in answers.values() if len(a) == len(attributes)]
    x = np.array([[1, *(a[o] for o in others)] for a in whole], float)
    y = np.array([a[survey_drivers.EXPLAINED] for a in whole], float)
    effects, *_ = np.linalg.lstsq(x, y, rcond=None)
    share = 1 - ((y - x @ effects) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    found = {r.Attribute: r for r in survey_drivers.survey_recommendation_drivers(spark, sf001).collect()}
    assert len(whole) > 100 and set(found) == set(others)
    for attribute, effect in zip(others, effects[1:]):
        assert found[attribute].effect == pytest.approx(effect, abs=1e-9)
        assert (found[attribute].observations, found[attribute].r_squared) == (len(whole), pytest.approx(share))


def test_undetermined_effects_are_null(spark):
    fit = lambda rows: survey_drivers.least_squares(spark.createDataFrame(rows, "x0 int, x1 int, x2 int"), "x2")
    assert fit([(1, 1, 2), (2, 2, 3), (3, 3, 5), (4, 4, 5)]) == (4, None, None)
    assert fit([(1, 2, 3), (2, 1, 3), (3, 5, 3), (1, 1, 3)]) == (4, None, None)
    assert fit([]) == (0, None, None)
    assert fit([(a, b, 4 * a + 3 * b - 1) for a, b in [(1, 2), (2, 1), (3, 5), (1, 1), (4, 4)]]) == (5, [4.0, 3.0], 1.0)
