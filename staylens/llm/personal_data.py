"""Personal data in texts: e-mail and IP addresses, card and phone numbers,
bank accounts, social security numbers and logins inside links.

Anchor expansion: an Aho-Corasick automaton runs once over each text and stops
only at characters and cues that such data cannot lack (an at-sign, a plus, a
digit, ``://``, ``IBAN``, ``SSN``, ``account``). A small deterministic parser
per kind then expands the anchor to the exact boundaries and validates it.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.llm.spans import SPANS, Span, count_of, of_kinds, span_text, spans_array
from staylens.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "account", "login")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_SSN = re.compile(r"[ :#]{0,3}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?))?[ :#]{1,3}([0-9]{8,17})(?![0-9])")
_LOGIN = re.compile(r"[A-Za-z0-9._~%-]+:[^\s:@/]+@[A-Za-z0-9.-]+")
_CUES = {"iban": _IBAN, "ssn": _SSN, "account": _ACCOUNT}


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in _DIGITS:
        automaton.add_word(digit, "digit")
    for word, anchor in (("@", "email"), ("+", "phone"), ("://", "login")):
        automaton.add_word(word, anchor)
    for cue in _CUES:
        for word in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(word, cue)
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Check digit rule of card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
    digits = [c for c in found if c in _DIGITS]
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn("".join(digits))
    return 9 <= len(digits) <= 15


def find_in_text(text: str) -> list[Span]:
    """Spans of one text. Spans of one kind never overlap; a span that fails
    validation still uses up its characters for its kind."""
    found: list[Span] = []
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, match: re.Match | None) -> None:
        if match:
            free[kind] = match.end()
            if _valid(kind, match[0]):
                found.append((kind, match.start(), match.end()))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last and text[last - 1] in _DIGITS:
                continue  # numbers are parsed from their first digit
            if last >= free["ip"]:
                take("ip", _IP.match(text, last))
            if last >= free["card"]:
                take("card", _CARD.match(text, last))
        elif anchor == "email":
            start = last
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (domain := _DOMAIN.match(text, last + 1)):
                found.append(("email", start, domain.end()))
                free["email"] = domain.end()
        elif anchor == "phone":
            if last >= free["phone"]:
                take("phone", _PHONE.match(text, last))
        elif anchor == "login":
            if last >= free["login"] and (login := _LOGIN.match(text, last + 1)):
                found.append(("login", login.start(), login.end()))
                free["login"] = login.end()
        elif (match := _CUES[anchor].match(text, last + 1)) and match.start(1) >= free[anchor]:
            if anchor != "iban" or _is_iban(match[1]):
                found.append((anchor, *match.span(1)))
                free[anchor] = match.end(1)
    return found


def mask_text(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind, e.g. ``[EMAIL]``.

    Overlapping spans become one stretch, named after the span that starts first.
    """
    pieces, at = [], 0
    for kind, start, end in sorted(find_in_text(text), key=lambda s: (s[1], -s[2], KINDS.index(s[0]))):
        if start >= at:
            pieces += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(pieces) + text[at:]


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    return spans_array([find_in_text(t.as_py() or "") for t in texts], KINDS)


@F.arrow_udf(StringType())
def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([None if (t := x.as_py()) is None else mask_text(t) for x in texts], pa.string())


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "personal_data") -> DataFrame:
    """``docs`` with an array column of spans (kind, start, end in code points,
    end exclusive), sorted by start.

    One row per input row, repeated rows included; an empty or null text has an
    empty array. A column already named ``output`` is replaced; no other
    column reaches the Python workers.
    """
    return docs.withColumn(output, _spans(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets.

    Null texts stay null; rows and other columns are unchanged.
    """
    return docs.withColumn(text, _masked(F.col(text)))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many spans of each basic kind, a checksum of those, and all spans."""
    spans = F.col("personal_data")
    return find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_text(of_kinds(spans, BASE_KINDS)), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
