"""Analyses built on the cleaned tables: a monthly sales forecast per country, respondent
segments, and a perceptual map of brands and attributes.

The heavy lifting (aggregating ledger lines and survey answers) runs as Spark jobs with
partial aggregation. What reaches the Spark driver is bounded by the questionnaire or the
calendar, never by the number of rows: the correspondence analysis decomposes a
brands-by-attributes table, and the segmentation uses Spark ML's distributed k-means.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.plans.financial import base_from_raw
from kiln.plans.ledger_quality import int_text
from kiln.sources.tables import read_table
from kiln.plans.survey import (
    RATINGS,
    current_submissions,
    distinct_questions,
    labelled_long,
    mapping_entries,
    responses_table,
)
from kiln.functions.text import ctrl_trim


# --------------------------------------------------------------------------- forecast


def monthly_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per country and calendar month (``month`` counts months since year 0), from
    the reporting base. Rows without an integer year and month 1-12 are left out, and so are
    months after the last export landed: nothing was sold then yet."""
    base = base_from_raw(spark, data_dir)
    ingested = base.select("Country", "Sales", "YM")
    parts = F.split("YM", "-")
    year, month = int_text(F.get(parts, 0)), int_text(F.get(parts, 1))
    landed = read_table(spark, data_dir, "export_files").agg(F.max("landed_at").alias("at"))
    last = landed.select(F.year("at") * 12 + F.month("at") - 1).scalar()
    plausible = year.between(1, 9999) & month.between(1, 12) & (F.size(parts) == 2)
    dated = ingested.select(
        "Country", "Sales", F.when(plausible, (year * 12 + month - 1).try_cast("int")).alias("month")
    ).filter(F.col("month") <= last)
    return dated.groupBy("Country", "month").agg(F.sum("Sales").cast("double").alias("sales"))


def forecast_next_month(monthly: DataFrame, window_months: int = 12) -> DataFrame:
    """Per country (NULL country included), forecast the month after its latest month.

    ``trend_forecast`` extends a least-squares line fitted to the trailing
    ``window_months`` months (missing months count as zero sales); ``naive_forecast``
    repeats the latest month, and ``trailing_mean`` is the window's average.
    """
    latest = monthly.groupBy("Country").agg(F.max("month").alias("last_month"))
    span = latest.select(
        "Country", "last_month", F.explode(F.sequence(F.col("last_month") - (window_months - 1), F.col("last_month"))).alias("month")
    )
    history = monthly.select(F.col("Country").alias("c"), F.col("month").alias("m"), "sales")
    same = span["Country"].eqNullSafe(history["c"]) & (span["month"] == history["m"])
    filled = span.join(history, same, "left").select("Country", "last_month", "month", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    fit = filled.groupBy("Country", "last_month").agg(
        F.regr_slope("sales", "month").alias("slope"),
        F.regr_intercept("sales", "month").alias("intercept"),
        F.avg("sales").alias("trailing_mean"),
        F.max_by("sales", "month").alias("last_sales"),
    )
    next_month = F.col("last_month") + 1

    def label(m):
        return F.concat_ws("-", F.floor(m / 12).cast("string"), ((m % 12) + 1).cast("string"))

    return fit.select(
        "Country",
        label(F.col("last_month")).alias("last_YM"),
        label(next_month).alias("forecast_YM"),
        F.col("last_sales").cast("decimal(28,2)").alias("naive_forecast"),
        F.col("trailing_mean").cast("decimal(28,2)").alias("trailing_mean"),
        F.coalesce(F.col("intercept") + F.col("slope") * next_month, F.col("trailing_mean"))
        .cast("decimal(28,2)")
        .alias("trend_forecast"),
    )


def monthly_country_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's total sales per country from its monthly history."""
    return forecast_next_month(monthly_country_sales(spark, data_dir))


def dense_monthly_sales(monthly: DataFrame) -> DataFrame:
    """Every country's monthly sales from its first to its last month, missing months as 0."""
    bounds = monthly.groupBy("Country").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = bounds.select("Country", F.explode(F.sequence("first", "last")).alias("month"))
    history = monthly.select(F.col("Country").alias("c"), F.col("month").alias("m"), "sales")
    same = grid["Country"].eqNullSafe(history["c"]) & (grid["month"] == history["m"])
    return grid.join(history, same, "left").select("Country", "month", F.coalesce("sales", F.lit(0.0)).alias("sales"))


def backtest_forecasts(monthly: DataFrame, window_months: int = 12) -> DataFrame:
    """Mean absolute error of the three forecasts over every month that has a full
    ``window_months`` of history, each forecast made only from the months before it."""
    dense = dense_monthly_sales(monthly)
    before = Window.partitionBy("Country").orderBy("month").rowsBetween(-window_months, -1)
    ordered = Window.partitionBy("Country").orderBy("month")
    fitted = dense.select(
        "Country",
        "month",
        "sales",
        F.count(F.lit(1)).over(before).alias("history"),
        F.lag("sales", 1).over(ordered).alias("naive"),
        F.avg("sales").over(before).alias("mean"),
        (F.regr_intercept("sales", "month").over(before) + F.regr_slope("sales", "month").over(before) * F.col("month")).alias("trend"),
    ).filter(F.col("history") == window_months)
    return fitted.groupBy("Country").agg(
        F.count(F.lit(1)).alias("months_tested"),
        F.avg(F.abs(F.col("naive") - F.col("sales"))).alias("naive_mae"),
        F.avg(F.abs(F.col("mean") - F.col("sales"))).alias("trailing_mean_mae"),
        F.avg(F.abs(F.coalesce("trend", "mean") - F.col("sales"))).alias("trend_mae"),
    )


def monthly_country_sales_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the monthly sales forecasts: for every country, the mean
    absolute error of the naive, trailing-mean and trend forecasts over its history."""
    return backtest_forecasts(monthly_country_sales(spark, data_dir))


# --------------------------------------------------------------------------- survey analyses


def rating(value: str = "Value") -> F.Column:
    """A trimmed answer of 1 to 5 as an integer; anything else is NULL."""
    v = ctrl_trim(value)
    return F.when(v.isin(*RATINGS), v.cast("int"))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(ResponseId, Brand, Attribute, rating)`` of current submissions, ratings only."""
    entries = mapping_entries(spark, data_dir)
    long = labelled_long(current_submissions(responses_table(spark, data_dir), distinct_questions(entries)), entries)
    return long.select("ResponseId", "Brand", "Attribute", rating().alias("rating")).filter(F.col("rating").isNotNull())


def survey_straightlining(spark: SparkSession, data_dir: str, min_ratings: int = 5) -> DataFrame:
    """Respondents who gave one and the same rating to every brand they rated on an
    attribute (at least ``min_ratings`` ratings), a common sign of careless answering."""
    ratings = current_ratings(spark, data_dir)
    per_attribute = ratings.groupBy("ResponseId", "Attribute").agg(
        F.count(F.lit(1)).alias("ratings"), F.min("rating").alias("low"), F.max("rating").alias("high")
    )
    return per_attribute.filter((F.col("ratings") >= min_ratings) & (F.col("low") == F.col("high"))).select(
        "ResponseId", "Attribute", "ratings", F.col("low").alias("rating")
    )


def survey_respondent_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment respondents by their mean rating per attribute with k-means.

    Each respondent's profile is its mean rating on every attribute (over all brands);
    attributes it did not rate take the attribute's overall mean. Spark ML fits k-means
    over the distributed profiles. ``distance`` is the Euclidean distance to the centre.
    """
    ratings = current_ratings(spark, data_dir)
    attributes = sorted({e.attribute for e in mapping_entries(spark, data_dir)})
    per_attribute = ratings.groupBy("ResponseId").pivot("Attribute", attributes).agg(F.avg("rating"))
    overall = {r["Attribute"]: r["m"] for r in ratings.groupBy("Attribute").agg(F.avg("rating").alias("m")).collect()}
    filled = per_attribute.select(
        "ResponseId",
        *[
            F.coalesce(F.col(f"`{a}`"), F.lit(overall.get(a) if overall.get(a) is not None else 3.0)).alias(f"f{i}")
            for i, a in enumerate(attributes)
        ],
    )
    features = VectorAssembler(inputCols=[f"f{i}" for i in range(len(attributes))], outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(features)
    assigned = model.transform(features)
    centres = model.clusterCenters()
    centre_cols = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    values = F.array(*[F.col(f"f{i}") for i in range(len(attributes))])
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(values, F.element_at(centre_cols, F.col("segment") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.select("ResponseId", F.col("segment").cast("int").alias("segment"), distance.alias("distance"))


def correspondence_coordinates(table: pd.DataFrame) -> pd.DataFrame:
    """Correspondence analysis of a brands-by-attributes count table (rows are brands).

    Returns principal coordinates on the first two dimensions with each point's mass.
    """
    counts = table.to_numpy(dtype=float)
    total = counts.sum()
    p = counts / total
    r = p.sum(axis=1)
    c = p.sum(axis=0)
    keep_r, keep_c = r > 0, c > 0
    p, r, c = p[keep_r][:, keep_c], r[keep_r], c[keep_c]
    s = (p - np.outer(r, c)) / np.sqrt(np.outer(r, c))
    u, sv, vt = np.linalg.svd(s, full_matrices=False)
    dims = min(2, len(sv))
    rows = (u[:, :dims] * sv[:dims]) / np.sqrt(r)[:, None]
    cols = (vt.T[:, :dims] * sv[:dims]) / np.sqrt(c)[:, None]
    if dims < 2:
        rows = np.pad(rows, ((0, 0), (0, 2 - dims)))
        cols = np.pad(cols, ((0, 0), (0, 2 - dims)))
    inertia = (sv**2) / (sv**2).sum() if (sv**2).sum() > 0 else np.zeros_like(sv)
    share = list(inertia[:2]) + [0.0] * (2 - min(2, len(inertia)))
    brands = table.index[keep_r]
    attrs = table.columns[keep_c]
    out = [
        ("brand", b, float(m), float(x), float(y), share[0], share[1]) for b, m, (x, y) in zip(brands, r, rows)
    ] + [("attribute", a, float(m), float(x), float(y), share[0], share[1]) for a, m, (x, y) in zip(attrs, c, cols)]
    return pd.DataFrame(out, columns=["kind", "label", "mass", "dim1", "dim2", "inertia_dim1", "inertia_dim2"])


def brand_attribute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive ratings (4 or 5) per brand and attribute over current submissions."""
    ratings = current_ratings(spark, data_dir)
    return ratings.groupBy("Brand", "Attribute").agg(F.count(F.when(F.col("rating") >= 4, 1)).alias("positive"))


def brand_attribute_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands and attributes on a two-dimensional perceptual map.

    Spark counts positive ratings per (brand, attribute); the resulting table has one
    cell per mapping entry, so its decomposition runs on the Spark driver.
    """
    cells = brand_attribute_table(spark, data_dir).toPandas()
    table = cells.pivot_table(index="Brand", columns="Attribute", values="positive", aggfunc="sum", fill_value=0)
    coords = correspondence_coordinates(table)
    return spark.createDataFrame(
        coords,
        "kind string, label string, mass double, dim1 double, dim2 double, inertia_dim1 double, inertia_dim2 double",
    )
