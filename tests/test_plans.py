"""Physical plans stay on the JVM and never pair rows quadratically."""

import re

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from staylens.functions.parse import parse_price
from staylens.operators.substring import substring_document_frequency
from staylens.plans import inputs
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def broadcast_parts(df):
    """What a plan broadcasts: for each broadcast the lines of the plan below it."""
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    depth = [re.search(r"[A-Za-z*]", line).start() for line in lines]
    for at, line in enumerate(lines):
        if "BroadcastHashJoin" in line:
            sides = [i for i in range(at + 1, len(lines)) if depth[i] == depth[at] + 3 and min(depth[at + 1 : i + 1]) > depth[at]]
            start = sides[0 if "BuildLeft" in line else 1]
            end = next((i for i in range(start + 1, len(lines)) if depth[i] <= depth[start]), len(lines))
            yield "\n".join(lines[start:end])


def test_substring_frequency_broadcasts_no_tokens_of_texts(spark):
    docs = inputs.listings(spark, data_dir("sf0.001")).select("listing_id", "description")
    terms = docs.limit(1).select(F.lit("a").alias("term"))
    found = substring_document_frequency(terms, docs, "listing_id", "substring_listing")
    assert not [part for part in broadcast_parts(found) if "listing_id" in part and "description" in part and "token" in part]
    assert found.count() == 1


def shuffles(df):
    """How often a plan deals out rows by keys."""
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count("Exchange hashpartitioning")


def test_a_price_is_matched_with_its_pattern_once(spark):
    prices = inputs.calendar(spark, data_dir("sf0.001")).select(parse_price(F.col("price")).alias("price"))
    assert prices._jdf.queryExecution().executedPlan().toString().lower().count("rlike") == 1
