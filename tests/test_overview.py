"""Scorecards, region context, request limits and advice against values worked out by hand. All rows are made up."""

import datetime
import json

from lieux.operators import extract
from lieux.sources.tables import SCHEMAS

TS = datetime.datetime(2024, 7, 1, tzinfo=datetime.UTC)


def table(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def test_exploration_reads_some_fields_differently(spark):
    def place(prefix):
        return json.dumps([{f"{prefix}geo": {f"{prefix}latitude": "45.5", f"{prefix}longitude": 2}}])
    rows = [dict(type='["schema:Place", "A", "B"]', hasDescription='[{"shortDescription": {"fr-FR": "x", "fr": ""}}]', isLocatedAt=place("schema:")),
            dict(type='["schema:Thing"]', hasDescription='[{"x": 1}, {"shortDescription": "y"}]', isLocatedAt=place("")), dict(type="[]"), dict(type='"Bar"'), dict(type="Bar, café"), dict()]
    got = extract.exploration_reading(table(spark, "raw_pois", [dict(page=0, pos=i, uuid="u", uri="u", **r) for i, r in enumerate(rows)]))
    assert {r.pos: tuple(r)[2:] for r in got.collect()} == {
        0: ("A", "x", 45.5, 2.0, ["type", "description", "point"]), 1: ("schema:Thing", "y", None, None, ["point"]), 2: (None, None, None, None, []),
        3: ("Bar", None, None, None, ["type"]), 4: ("Bar, café", None, None, None, ["type"]), 5: (None, None, None, None, [])}
