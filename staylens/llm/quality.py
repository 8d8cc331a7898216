"""Quality filter whose limits follow the data instead of fixed cutoffs.

Each text gets a few measures of junk (symbols, capitals, punctuation, repeated
words and lines). Quantile sketches summarise every measure per language and
source; sketches merge, so the language and corpus levels cost no further pass.
A document is kept if no measure lies far above what is usual where it comes
from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from staylens.llm.staging import stored
from staylens.llm.words import SPACED_WORDS, shingle_hashes, word_blocks
from staylens.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

# Each measure is a ratio of two counts; the third value is its slack, an excess
# over the usual range that is still harmless.
MEASURES = {
    "symbols": ("n_symbols", "n_words", 0.15),
    "capitals": ("n_capitals", "word_chars", 0.20),
    "marks": ("n_marks", "n_words", 0.60),
    "repeats": ("n_repeat_words", "n_words", 0.45),
    "lines": ("n_dup_lines", "n_lines", 0.40),
}
SPREADS = 4.0  # interquartile ranges above the median that count as usual
MIN_GROUP = 200  # smaller groups use the limits of their language, then of the corpus

_SPACE = " \t\n\r\x0b\x0c"


def _repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words, and words within a three-word window that occurs twice or more."""
    words, repeats = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for row, hashes, starts in word_blocks(texts, SPACED_WORDS):
        counts = np.diff(starts)
        words[row : row + len(counts)] = counts
        windows = shingle_hashes(hashes, 3)
        owner = np.repeat(np.arange(len(counts)), counts)
        inside = np.flatnonzero(owner[: len(windows)] == owner[2:])
        # the text number is part of the key, so windows are compared within a text only
        keys = windows[inside] + owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        covered = np.zeros(len(hashes), bool)
        for step in range(3):
            covered[inside[twice] + step] = True
        repeats[row : row + len(counts)] = np.bincount(owner[covered], minlength=len(counts))
    return words, repeats


def count_in_texts(texts: pa.Array) -> pa.StructArray:
    """The ``COUNTS`` of every text; a null text counts as an empty one."""
    words, repeats = _repeated_words(texts)
    rest = []
    for value in texts:
        text = value.as_py() or ""
        lines = [line for line in text.split("\n") if line.strip(_SPACE)]
        rest.append((
            len(text) - sum(map(text.count, _SPACE)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines),
            len(lines) - len(set(lines)),
            sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            sum(map(text.count, "!?.,;:")),
        ))
    chars, symbols, lines, same_lines, capitals, marks = np.array(rest, np.int64).reshape(-1, 6).T
    return pa.StructArray.from_arrays(
        [pa.array(x) for x in (words, chars, symbols, lines, same_lines, repeats, capitals, marks)], list(COUNTS)
    )


@F.arrow_udf(StructType([f for name in COUNTS for f in StructType().add(name, LongType())]))
def _counts(texts: pa.Array) -> pa.Array:
    return count_in_texts(texts)


def _limits(n: Column) -> Column:
    """Per measure the upper limit and the median of one group of sketches."""
    quantile = F.kll_sketch_get_quantile_double
    return F.struct(
        n.alias("n"),
        *[
            F.struct(
                (quantile(m, F.lit(0.5)) + SPREADS * (quantile(m, F.lit(0.75)) - quantile(m, F.lit(0.25))) + slack).alias("limit"),
                quantile(m, F.lit(0.5)).alias("median"),
            ).alias(m)
            for m, (_, _, slack) in MEASURES.items()
        ],
    )


def usual_ranges(measured: DataFrame, lang: str, source: str) -> DataFrame:
    """One row per (language, source): the highest usual value of every measure.

    A group of fewer than ``MIN_GROUP`` documents takes the limits of its
    language, or of the corpus if that is small too. So does, measure by
    measure, a source whose median is beyond its language's limit: it is junk
    as a whole and must not set its own standard.
    """
    merge = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    sketches = stored(
        measured.groupBy(lang, source).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]),
        "quality-sketches",
    )
    corpus = sketches.agg(F.sum("n").alias("n"), *merge).select(_limits(F.col("n")).alias("x")).scalar()
    languages = sketches.groupBy(F.col(lang).alias("of")).agg(F.sum("n").alias("n"), *merge).select("of", _limits(F.col("n")).alias("language"))
    groups = sketches.select(lang, source, _limits(F.col("n")).alias("own"), corpus.alias("corpus"))
    own, language, everything = F.col("own"), F.col("language"), F.col("corpus")
    wider = F.when(language["n"] >= MIN_GROUP, language).otherwise(everything)
    return groups.join(languages, F.col(lang).eqNullSafe(F.col("of"))).withColumn("wider", wider).select(
        lang,
        source,
        *[
            F.when((own["n"] >= MIN_GROUP) & (own[m]["median"] <= F.col("wider")[m]["limit"]), own[m]["limit"])
            .otherwise(F.col("wider")[m]["limit"])
            .alias(m)
            for m in MEASURES
        ],
    )


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts of each text,
    ``base_failed`` (fewer than 50 words, or more than half of them repeated)
    and ``kept``.

    One row per input row, repeated rows included. Null and empty texts have no
    words and fail. Null languages and sources form groups of their own. A
    column already named ``quality`` is replaced.
    """
    packed = docs.select(F.struct(*docs.columns).alias("row"), _counts(F.col(text)).alias("counts"))
    measured = packed.select("row", "counts", F.col(f"row.`{lang}`").alias("lang"), F.col(f"row.`{source}`").alias("source"), "counts.*")
    # measures of texts without words are null, which the sketches skip
    measured = measured.select("row", "counts", "lang", "source", *[F.try_divide(F.col(top), F.col(bottom)).alias(m) for m, (top, bottom, _) in MEASURES.items()])
    limits = stored(usual_ranges(measured.drop("row", "counts"), "lang", "source"), "quality-limits")
    limits = limits.select(F.col("lang").alias("l"), F.col("source").alias("s"), F.struct(*MEASURES).alias("limits"))
    count = F.col("counts")
    failed = (count["n_words"] < 50) | (100 * count["n_repeat_words"] > 50 * count["n_words"])
    usual = F.forall(F.array(*[F.coalesce(F.col(m) <= F.col("limits")[m], F.lit(True)) for m in MEASURES]), lambda ok: ok)
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    return judged.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "quality"],
        F.struct("counts.*", failed.alias("base_failed"), (~failed & usual).alias("kept")).alias("quality"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with their own columns."""
    return judge_quality(docs).where("quality.kept").select(*docs.columns)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the counts behind the verdict, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge_quality(docs).select("doc_id", *[F.col("quality")[c].alias(c) for c in columns])
