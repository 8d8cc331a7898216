"""License scan: hundreds of signature rules, in DataFrame expressions alone.

A text is cut into words once. Only where one of the rules' keywords stands are
that keyword's patterns tried, on the few words around it, so the cost hardly
depends on the number of rules. Where detections overlap, one that lies within
another of the same or a higher priority is dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.license_rules import RULES
from staylens.sources.tables import read_table

BASE_PRIORITY = 3
SPAN = 20  # words, more than any signature has
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Detections that can begin within SPAN words before another one, at most.
_NEAR = 2 * SPAN * max(Counter(rule.keyword for rule in RULES).values())


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _rules_by_keyword() -> Column:
    pairs = []
    for keyword in dict.fromkeys(rule.keyword for rule in RULES):
        own = [
            F.struct(
                F.lit(order).alias("rule"),
                F.lit(rule.label).alias("label"),
                F.lit(rule.priority).alias("priority"),
                F.lit(rule.before).alias("before"),
                F.lit(f"^(?:{rule.pattern})(?= |$)").alias("pattern"),
            )
            for order, rule in enumerate(RULES)
            if rule.keyword == keyword
        ]
        pairs += [F.lit(keyword), F.array(*own)]
    return F.create_map(*pairs)


def _matches(words: Column, at: Column) -> Column:
    """Detections of the rules whose keyword is word ``at``, in the order they are compared in."""

    def match(rule: Column) -> Column:
        start = at - rule["before"]
        around = F.when(start >= 0, F.array_join(F.slice(words, F.greatest(start, F.lit(0)) + 1, SPAN), " "))
        size = F.size(F.split(F.regexp_substr(around, rule["pattern"]), " "))
        return F.struct(
            start.alias("start"),
            (-(start + size)).alias("minus_end"),
            (-rule["priority"]).alias("minus_priority"),
            rule["rule"].alias("rule"),
            rule["label"].alias("label"),
        )

    found = F.transform(F.try_element_at(_rules_by_keyword(), words[at]), match)
    return F.filter(found, lambda x: x["minus_end"] < -x["start"])


def _resolved(found: Column) -> Column:
    """Detections that do not lie within an earlier one of the same or a higher priority."""

    def stands(x: Column, i: Column) -> Column:
        earlier = F.slice(found, F.greatest(i - _NEAR, F.lit(0)) + 1, F.least(i, F.lit(_NEAR)))
        return ~F.exists(earlier, lambda y: (y["minus_end"] <= x["minus_end"]) & (y["minus_priority"] <= x["minus_priority"]))

    return F.filter(found, stands)


def _detections(words: Column) -> Column:
    known = F.array(*[F.lit(k) for k in dict.fromkeys(rule.keyword for rule in RULES)])

    def scan(keywords: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda at: F.array_contains(keywords, words[at]))
        found = F.array_sort(F.flatten(F.transform(places, lambda at: _matches(words, at))))
        report = F.transform(
            _with(found, _resolved),
            lambda x: F.struct(
                x["label"].alias("label"), x["start"].alias("start"), (-x["minus_end"]).alias("end"), (-x["minus_priority"]).alias("priority")
            ),
        )
        return F.when(F.size(keywords) > 0, report)

    return _with(F.array_intersect(words, known), scan)


def find_licenses(docs: DataFrame, text: str = "text", output: str = "licenses") -> DataFrame:
    """``docs`` with a struct column: ``n_words`` and ``found``, an array of
    detections (label, first word, end word exclusive, priority) in text order.

    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters,
    counted from 0. One row per input row; an empty or null text has no words
    and an empty array. A column already named ``output`` is replaced.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_A_WORD), "")
    nothing = F.array().cast("array<struct<label:string,start:int,end:int,priority:int>>")
    scanned = _with(
        words, lambda w: F.struct(F.size(w).alias("n_words"), F.coalesce(_detections(w), nothing).alias("found"))
    )
    return docs.withColumn(output, scanned)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, places and labels of the plain license phrases, and all labels found.

    The score is the highest priority found, on a scale from 0 to 1.
    """
    found = F.col("licenses.found")
    base = F.filter(found, lambda x: x["priority"] == BASE_PRIORITY)

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda x: x["label"]))), ",")

    starts = F.transform(base, lambda x: x["start"].cast("long"))
    return find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.col("licenses.n_words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        (F.coalesce(F.array_max(F.transform(found, lambda x: x["priority"])), F.lit(0)) / BASE_PRIORITY).alias("score"),
    )
