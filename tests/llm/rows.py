"""Rows that the tests of corpus operators have in common."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def prose(seed: int, n: int, vocabulary: int = 5000) -> str:
    """Invented words; two seeds share no long run of them."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_documents(spark, *texts):
    """The given texts plus null, empty, blank and repeated ones, with columns whose
    names operators use themselves."""
    rows = [(i, text, "en", "src1") for i, text in enumerate([*texts, None, "", "   \n", texts[0]])]
    rows.append(rows[0])
    found = spark.createDataFrame(rows, SCHEMA)
    return found.selectExpr("*", "'kept' as row", "1 as at", "'x' as node", "2 as doc", "true as found")


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
