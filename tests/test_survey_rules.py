"""Survey rules on small invented tables: missing mapped columns fail by name, the CSV
sink refuses to overwrite, and labels come from the mapping matrix as written."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kiln.plans import survey
from kiln.sources.files import write_csv


def survey_folder(mapping: dict, responses: dict) -> str:
    folder = tempfile.mkdtemp(prefix="survey-")
    pq.write_table(pa.table(mapping), os.path.join(folder, "attribute_map.parquet"))
    pq.write_table(pa.table(responses), os.path.join(folder, "survey_responses.parquet"))
    return folder


# Made-up questionnaire: two attributes, two brands (one with a space and an ampersand),
# one empty cell, and a question name that holds a dot.
MAPPING = {
    "attribute": ["is fast", "is fair"],
    "acme": ["speed_1", "fair.price_1"],
    "bolt & co": ["speed_2", ""],
}
RESPONSES = {
    "response_id": ["R_1", "R_2"],
    "start_date": ["2020-01-05 09:00:00", "2020-01-06 09:00:00"],
    "end_date": ["2020-01-05 10:00:00", None],
    "progress": ["100", "100"],
    "duration_s": ["60", "60"],
    "speed_1": ["5", None],
    "speed_2": [None, " 4 "],
    "fair.price_1": ["a,b:c", "Don't know"],
    "unused": ["x", "y"],
}


def test_labelled_rows_from_the_matrix(spark):
    folder = survey_folder(MAPPING, RESPONSES)
    rows = sorted(tuple(r) for r in survey.survey_long_filled(spark, folder).collect())
    assert rows == [
        ("R_1", "2020-01-05 10:00:00", "acme", "is fair", "a,b:c"),
        ("R_1", "2020-01-05 10:00:00", "acme", "is fast", "5"),
        ("R_1", "2020-01-05 10:00:00", "bolt & co", "is fast", "null"),
        ("R_2", "null", "acme", "is fair", "Don't know"),
        ("R_2", "null", "acme", "is fast", "null"),
        ("R_2", "null", "bolt & co", "is fast", " 4 "),
    ]


def test_missing_mapped_column_fails_by_name(spark):
    responses = {k: v for k, v in RESPONSES.items() if k != "speed_2"}
    folder = survey_folder(MAPPING, responses)
    with pytest.raises(ValueError, match="speed_2"):
        survey.survey_long(spark, folder)


def test_csv_sink_refuses_an_existing_folder(spark):
    df = spark.createDataFrame([("a",)], "v string")
    target = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    write_csv(df, target)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        write_csv(df, target)
