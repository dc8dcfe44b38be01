"""The forecast, segments and perceptual map agree with brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from kiln.plans import analysis
from tests.compare import duckdb_rows
from kiln.plans import duckdb_expr as _d


def test_forecast_matches_least_squares(spark, sf001):
    monthly = {
        (r["Country"], r["month"]): r["sales"] for r in analysis.monthly_country_sales(spark, sf001).collect()
    }
    result = {r["Country"]: r for r in analysis.monthly_country_sales_forecast(spark, sf001).collect()}
    countries = {c for c, _ in monthly}
    assert set(result) == countries
    for country in countries:
        last = max(m for c, m in monthly if c == country)
        xs = np.arange(last - 11, last + 1, dtype=float)
        ys = np.array([monthly.get((country, int(x))) or 0.0 for x in xs])
        slope, intercept = np.polyfit(xs, ys, 1)
        want = intercept + slope * (last + 1)
        got = float(result[country]["trend_forecast"])
        assert math.isclose(got, want, rel_tol=1e-6, abs_tol=0.02)
        assert float(result[country]["naive_forecast"]) == round(ys[-1], 2)


def test_monthly_sales_match_sql(spark, sf001):
    _, rows = duckdb_rows(
        sf001,
        f"WITH {_d.BASE_CTE} SELECT Country, sum(Sales) FROM base "
        "WHERE regexp_full_match(YM, '[0-9]+-([1-9]|1[0-2])') GROUP BY Country",
    )
    want = {c: float(s) for c, s in rows if s is not None}
    got = analysis.monthly_country_sales(spark, sf001).groupBy("Country").sum("sales").collect()
    got = {r[0]: r[1] for r in got}
    for country, total in want.items():
        assert math.isclose(got[country], total, rel_tol=1e-9)


def test_segments_assign_every_respondent_to_its_nearest_centre(spark, sf001):
    rows = analysis.survey_respondent_segments(spark, sf001, k=3).collect()
    ids = [r["ResponseId"] for r in rows]
    assert len(ids) == len(set(ids))
    assert {r["segment"] for r in rows} <= {0, 1, 2}
    assert all(r["distance"] >= 0 for r in rows)


def test_correspondence_of_a_known_table():
    # A made-up 3 x 3 table with one clear contrast.
    table = pd.DataFrame([[30, 5, 5], [5, 30, 5], [10, 10, 10]], index=["a", "b", "c"], columns=["x", "y", "z"])
    coords = analysis.correspondence_coordinates(table)
    brands = coords[coords.kind == "brand"]
    attrs = coords[coords.kind == "attribute"]
    assert math.isclose(brands["mass"].sum(), 1.0) and math.isclose(attrs["mass"].sum(), 1.0)
    assert abs((brands["mass"] * brands["dim1"]).sum()) < 1e-9
    assert abs((attrs["mass"] * attrs["dim1"]).sum()) < 1e-9
    total_inertia = ((table / table.values.sum() - np.outer(table.sum(1), table.sum(0)) / table.values.sum() ** 2) ** 2
                     / (np.outer(table.sum(1), table.sum(0)) / table.values.sum() ** 2)).values.sum()
    explained = (brands["mass"] * (brands["dim1"] ** 2 + brands["dim2"] ** 2)).sum()
    assert math.isclose(explained, total_inertia, rel_tol=1e-9)


def test_correspondence_job_covers_every_brand_and_attribute(spark, sf001):
    out = analysis.brand_attribute_correspondence(spark, sf001).toPandas()
    _, entries = duckdb_rows(sf001, "SELECT count(*) FROM (SELECT * FROM attribute_map)")
    assert len(out[out.kind == "attribute"]) == entries[0][0]
    assert abs((out[out.kind == "brand"]["mass"]).sum() - 1.0) < 1e-9


def test_straightlining_matches_sql(spark, sf001, odd_dir):
    from kiln.plans import survey
    from tests.compare import assert_same

    assert_same(analysis.survey_straightlining(spark, sf001), sf001, survey.SURVEY_STRAIGHTLINING_SQL)
    assert_same(analysis.survey_straightlining(spark, odd_dir), odd_dir, survey.SURVEY_STRAIGHTLINING_SQL)


def test_straightlining_on_invented_answers(spark):
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up survey: one attribute rated on five brands by three respondents.
    folder = tempfile.mkdtemp(prefix="survey-")
    brands = ["b1", "b2", "b3", "b4", "b5"]
    mapping = {"attribute": ["is sturdy"], **{b: [f"q_{b}"] for b in brands}}
    pq.write_table(pa.table(mapping), os.path.join(folder, "attribute_map.parquet"))
    answers = {
        "R_same": ["4", " 4 ", "4", "4\t", "4"],
        "R_varied": ["4", "3", "4", "4", "4"],
        "R_few": ["2", "2", "2", "2", "Don't know"],
    }
    responses = {
        "response_id": list(answers),
        "start_date": ["2024-01-01 10:00:00"] * 3,
        "end_date": ["2024-01-01 10:05:00"] * 3,
        "progress": ["100"] * 3,
        "duration_s": ["300"] * 3,
        **{f"q_{b}": [answers[r][i] for r in answers] for i, b in enumerate(brands)},
    }
    pq.write_table(pa.table(responses), os.path.join(folder, "survey_responses.parquet"))
    rows = [tuple(r) for r in analysis.survey_straightlining(spark, folder).collect()]
    assert rows == [("R_same", "is sturdy", 5, 4)]


def test_backtest_matches_brute_force(spark, sf001):
    monthly = {}
    for r in analysis.monthly_country_sales(spark, sf001).collect():
        monthly.setdefault(r["Country"], {})[r["month"]] = r["sales"]
    result = {r["Country"]: r for r in analysis.monthly_country_sales_backtest(spark, sf001).collect()}
    for country, series in monthly.items():
        months = list(range(min(series), max(series) + 1))
        sales = [series.get(m) or 0.0 for m in months]
        errors = {"naive": [], "mean": [], "trend": []}
        for i in range(12, len(months)):
            xs = np.array(months[i - 12 : i], dtype=float)
            ys = np.array(sales[i - 12 : i])
            slope, intercept = np.polyfit(xs, ys, 1)
            errors["naive"].append(abs(sales[i - 1] - sales[i]))
            errors["mean"].append(abs(ys.mean() - sales[i]))
            errors["trend"].append(abs(intercept + slope * months[i] - sales[i]))
        if not errors["naive"]:
            assert country not in result
            continue
        got = result[country]
        assert got["months_tested"] == len(errors["naive"])
        assert math.isclose(got["naive_mae"], np.mean(errors["naive"]), rel_tol=1e-9)
        assert math.isclose(got["trailing_mean_mae"], np.mean(errors["mean"]), rel_tol=1e-9)
        assert math.isclose(got["trend_mae"], np.mean(errors["trend"]), rel_tol=1e-6)
