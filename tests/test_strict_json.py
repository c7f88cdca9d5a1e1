"""A response body counts as JSON only when it is one value; the bodies are made up for the test."""

import datetime

import pytest

from shopmetrics.sources import catalog

BODIES = {"[1]": "valid", " [1, 2]\n": "valid", "[1] [2]": "malformed", "[1]]": "malformed", "[1]\n[2]": "malformed",
          '{"a": 1}\n{"a": 2}': "malformed", '"Service unavailable"': "not_array", "": "malformed", "1, 2": "malformed",
          '1, "b": 2': "malformed", "null": "not_array", "[1": "malformed"}


def test_outcomes(spark):
    now = datetime.datetime(2026, 1, 1)
    rows = [(i, "u", 200, now, body) for i, body in enumerate(BODIES)]
    fetches = spark.createDataFrame(rows, "fetch_id long, url string, status int, fetched_at timestamp_ntz, body string")
    assert {r.fetch_id: r.outcome for r in catalog.classify_documents(fetches).collect()} == dict(enumerate(BODIES.values()))


@pytest.mark.parametrize(("line", "rows"), [('{"id": 1}', 1), ('{"id": 1} {"id": 2}', 0), ("[1]", 0)])
def test_lines(spark, line, rows):
    lines = spark.createDataFrame([("s", 1, line)], "snapshot string, line_no long, line string")
    assert catalog.read_snapshots(lines).count() == rows
