"""Edge cases on made-up rows: odd JSON bodies, long chains and replays without further recordings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtside.functions.payload import as_object, is_object, parse_body
from courtside.operators.components import connected_components
from courtside.operators.payloads import with_box_analysis


def test_a_body_is_exactly_one_json_value(spark):
    bodies = {'\n\t{"a": 1}': True, '{"a": 1} rest': None, '{"a": 1, "a": 2}': True, "[1]": False,
              "": None, "1, 2": None, "null": False, "<html>": None}
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("v", parse_body("body"))
    got = {r.body: r for r in df.select("body", F.col("v").isNotNull().alias("json"), is_object("v").alias("object"),
                                        as_object("v").alias("m")).collect()}
    assert {b: (r.object if r.json else None) for b, r in got.items()} == bodies
    assert got['{"a": 1, "a": 2}'].m == {"a": "2"}


def test_an_empty_stats_object_is_no_failure(spark):
    quarters = '"ByQuarter": [{"Team": "A"}, {"Team": "B"}]'
    df = spark.createDataFrame([(k, "{%s, \"Stats\": %s}" % (quarters, k)) for k in ("[]", "{}", "7")],
                               "stats string, body string").withColumn("v", parse_body("body"))
    rows = with_box_analysis(df.withColumn("is_object", is_object("v"))).select("stats", "box.error").collect()
    assert {r.stats: r.error for r in rows} == {"[]": None, "{}": None, "7": "no_stats"}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).select("id", (F.col("id") + 1).alias("next"))
    found = connected_components(links, "id", "next").collect()
    assert len(found) == 201 and {r.component for r in found} == {0}
