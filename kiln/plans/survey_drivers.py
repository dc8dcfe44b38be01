"""Which brand attributes go along with recommending a brand, each apart from the others.

A linear model explains how much respondents recommend a brand by their ratings of it on all other
attributes. Spark sums the products of all pairs of ratings in one pass. These sums, a table as
wide as the number of attributes, determine the model. They are whole numbers and are solved as
fractions, so whether the coefficients are determined at all is decided exactly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.analysis import rating
from kiln.plans.survey import (
    current_submissions,
    distinct_questions,
    mapping_entries,
    quote_name,
    require_columns,
    responses_table,
)
from kiln.sources.tables import read_survey_table

EXPLAINED = "is worth recommending"


def complete_ratings(responses: DataFrame, questions: list[list[str]]) -> DataFrame:
    """One row per response and brand that is rated on every attribute, ratings as ``x0``, ``x1``
    and so on. ``questions`` lists the columns of each brand in the order of the attributes."""
    brands = ["struct(" + ", ".join(f"{quote_name(q)} AS x{i}" for i, q in enumerate(own)) + ")" for own in questions]
    rows = responses.select(F.expr(f"inline(array({', '.join(brands)}))"))
    return rows.select(*(rating(c).alias(c) for c in rows.columns)).dropna()


def solve(matrix: list[list[int]], right: list[int]) -> list[Fraction] | None:
    """The solution of a square system, or None if it has none or many."""
    rows = [[Fraction(v) for v in (*row, value)] for row, value in zip(matrix, right)]
    for k in range(len(rows)):
        pivot = next((r for r in rows[k:] if r[k]), None)
        if pivot is None:
            return None
        rows.remove(pivot)
        rows.insert(k, [v / pivot[k] for v in pivot])
        rows = [row if i == k else [v - row[k] * p for v, p in zip(row, rows[k])] for i, row in enumerate(rows)]
    return [row[-1] for row in rows]


def least_squares(ratings: DataFrame, explained: str) -> tuple[int, list[float] | None, float | None]:
    """Number of rows, coefficients of all other columns and explained share of the variance.

    The last two are None if the rows don't determine them.
    """
    others = [c for c in ratings.columns if c != explained]
    terms = {"one": F.lit(1)} | {c: F.col(c) for c in (*others, explained)}
    names = list(terms)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = ratings.agg(*(F.coalesce(F.sum(terms[a] * terms[b]), F.lit(0)).alias(f"{a}_{b}") for a, b in pairs)).first()
    total = {pair: int(value) for pair, value in zip(pairs, sums)}
    total |= {(b, a): value for (a, b), value in total.items()}
    rows, known = total["one", "one"], names[:-1]
    spread = rows * total[explained, explained] - total["one", explained] ** 2
    found = solve([[total[a, b] for b in known] for a in known], [total[a, explained] for a in known]) if spread else None
    if found is None:
        return rows, None, None
    missed = total[explained, explained] - sum(f * total[a, explained] for f, a in zip(found, known))
    return rows, [float(f) for f in found[1:]], float(1 - missed * rows / spread)


def survey_recommendation_drivers(spark: SparkSession, data_dir: str, explained: str = EXPLAINED) -> DataFrame:
    """The effect of each attribute on recommending a brand, with the number of observations and
    the explained share of the variance. Each respondent counts by its current submission."""
    schema = "Attribute string, effect double, observations bigint, r_squared double"
    attributes = [r[0] for r in read_survey_table(spark, data_dir, "attribute_map").select("attribute").collect()]
    if explained not in attributes:
        return spark.createDataFrame([], schema)
    entries = mapping_entries(spark, data_dir)
    cells = {(e.brand, e.attribute): e.question for e in entries}
    brands = sorted({e.brand for e in entries})
    questions = [[cells.get((brand, attribute)) for attribute in attributes] for brand in brands]
    whole = [own for own in questions if None not in own]
    rows, effects, share = 0, None, None
    if whole:
        responses = responses_table(spark, data_dir)
        require_columns(responses, [e.question for e in entries])
        ratings = complete_ratings(current_submissions(responses, distinct_questions(entries)), whole)
        rows, effects, share = least_squares(ratings, f"x{attributes.index(explained)}")
    others = [a for a in attributes if a != explained]
    return spark.createDataFrame([(a, e, rows, share) for a, e in zip(others, effects or [None] * len(others))], schema)
