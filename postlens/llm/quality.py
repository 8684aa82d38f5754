"""Quality rules: fixed limits first, then robust outlier tests within each language and source.

What counts as normal differs between a forum in German and a news site in
English. For each language and source, the minimum-covariance-determinant method
estimates the centre and spread of a few text statistics from the three quarters
of its texts that lie closest together, so that junk can't shift the estimate.
Texts far from the centre, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import column, staged, with_text_columns
from postlens.llm.wordhash import byte_table, hash_windows, hash_words, mix, split_words, text_bytes
from postlens.operators.lookup import broadcast_if_small

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

#: Share of a group's rows that the covariance is taken over, and how often that subset is chosen anew.
SUPPORT = 0.75
STEPS = 4
#: Groups with fewer rows are judged together.
MIN_GROUP_ROWS = 100
#: Normal deviate of the cut-off: about one clean text in a million lies beyond it.
CUTOFF_DEVIATE = 4.75

_SYMBOLS = byte_table(b"#*$%&|<>")
_LINE_END = byte_table(b"\n")
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_STATISTICS = "n_words long, word_chars long, n_symbols long, n_upper long, n_dup_lines long, n_repeat_words long"


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    found = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found, again


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Words, code points in words, symbols, capitals A to Z, repeated lines and words in repeated passages."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    in_words = np.zeros(len(data) + 1, dtype=np.int8)
    in_words[words.starts] += 1
    in_words[words.ends] -= 1
    characters = (np.cumsum(in_words)[:-1] > 0) & ((data & 0xC0) != 0x80)

    lines = split_words(data, offsets, _LINE_END)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text = lines.text_of()
    _, again = _repeated(mix(hash_words(lines) + line_text.astype(np.uint64)))
    repeated_lines = np.bincount(line_text[again & with_word], minlength=len(texts))

    owner = words.text_of()
    runs = hash_windows(hash_words(words), REPEAT_WINDOW)
    within = np.flatnonzero(owner[: len(runs)] == owner[REPEAT_WINDOW - 1 :][: len(runs)])
    found, _ = _repeated(mix(runs[within] + owner[within].astype(np.uint64)))
    cover = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(cover, within[found], 1)
    np.add.at(cover, within[found] + REPEAT_WINDOW, -1)
    covered = np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=len(texts))
    return [
        words.counts(),
        _per_text(characters, offsets),
        _per_text(_SYMBOLS[data], offsets),
        _per_text(_UPPER[data], offsets),
        repeated_lines,
        covered,
    ]


def _features() -> list[Column]:
    """The statistics on scales where clean texts scatter evenly."""
    words, characters = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [
        F.log(characters / words),
        F.sqrt(F.col("n_symbols") / characters),
        F.sqrt(F.col("n_upper") / characters),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_dup_lines") / words),
    ]


#: Least standard deviation of each feature: a group whose texts hold no symbols at all still allows a few.
SPREAD_FLOOR = (0.05, 0.05, 0.04, 0.12, 0.05)
_SIZE = len(SPREAD_FLOOR)


def _chi_square(deviate: float) -> float:
    """Quantile of the chi-square distribution with one degree per feature (Wilson and Hilferty)."""
    return _SIZE * (1 - 2 / (9 * _SIZE) + deviate * (2 / (9 * _SIZE)) ** 0.5) ** 3


def _distance(features: str = "features") -> Column:
    """Squared Mahalanobis distance of a row from the centre beside it."""
    apart = [F.col(features)[i] - F.col("centre")[i] for i in range(_SIZE)]
    terms = [F.col("precision")[i * _SIZE + j] * apart[i] * apart[j] for i in range(_SIZE) for j in range(_SIZE)]
    return sum(terms[1:], terms[0])


def _centres(rows: DataFrame) -> DataFrame:
    """Mean and inverse covariance of the features in each group."""
    x = [F.col("features")[i] for i in range(_SIZE)]
    pairs = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
    sums = rows.groupBy("group").agg(
        F.array(*[F.avg(v) for v in x]).alias("centre"), F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("spread")
    )

    @F.pandas_udf("array<double>")
    def inverse(spread: pd.Series) -> pd.Series:
        out = []
        for values in spread:
            matrix = np.zeros((_SIZE, _SIZE))
            for (i, j), v in zip(pairs, values, strict=True):
                matrix[i, j] = matrix[j, i] = v
            out.append(np.linalg.inv(matrix + np.diag(np.square(SPREAD_FLOOR))).ravel())
        return pd.Series(out)

    return sums.select("group", "centre", inverse("spread").alias("precision"))


def robust_centres(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance per ``group`` by the minimum covariance determinant.

    Starts at the medians, then repeatedly takes the ``SUPPORT`` share of rows nearest to
    the last centre. Each step is one aggregation over all rows; no group is gathered in a task.
    """
    flat = [0.0 if i != j else SPREAD_FLOOR[i] ** -2 for i in range(_SIZE) for j in range(_SIZE)]
    centres = rows.groupBy("group").agg(
        F.array(*[F.percentile_approx(F.col("features")[i], 0.5, 1000) for i in range(_SIZE)]).alias("centre")
    ).withColumn("precision", F.array(*map(F.lit, flat)))
    for _ in range(STEPS):
        centres = staged(centres, "quality-centres")
        measured = rows.join(broadcast_if_small(centres), "group").withColumn("distance", _distance())
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", SUPPORT, 1000).alias("limit"))
        near = measured.join(broadcast_if_small(staged(limits, "quality-limits")), "group").where("distance <= limit")
        centres = _centres(near.select("group", "features"))
    return staged(centres, "quality-centres")


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Add each text's statistics, ``base_failed``, its ``distance`` from its group, and ``kept``.

    A text fails at once with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` percent of its words in repeated passages; a null or empty
    text has no words. The rest is judged within its language and source, where null is a
    value of its own. Groups under ``MIN_GROUP_ROWS`` rows are judged as one; if even
    that is too small, its rows are kept. The text itself isn't returned. Input columns named
    like a result are replaced.
    """
    keep = [c for c in docs.columns if c != text]
    place = F.struct(column(lang).alias("lang"), column(source).alias("source"))
    docs = docs.withColumn("__place", F.to_json(place))
    counted = with_text_columns(docs, _STATISTICS, text_statistics, text, [*keep, "__place"])
    counted = counted.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    ).withColumn("features", F.array(*_features()))
    counted = staged(counted, "quality-statistics")
    passed = counted.where(~F.col("base_failed"))
    sizes = passed.groupBy("__place").count()
    groups = sizes.select("__place", F.when(F.col("count") >= MIN_GROUP_ROWS, F.col("__place")).otherwise("").alias("group"))
    groups = staged(groups, "quality-groups")
    rows = counted.join(broadcast_if_small(groups), "__place", "left")
    fitted = rows.where(~F.col("base_failed")).select("group", "features")
    centres = robust_centres(fitted)
    enough = staged(fitted.groupBy("group").count().where(F.col("count") >= MIN_GROUP_ROWS).select("group"), "quality-sizes")
    centres = centres.join(enough, "group", "left_semi")
    judged = rows.join(broadcast_if_small(centres), "group", "left").withColumn("distance", _distance())
    far = F.coalesce(F.col("distance") > _chi_square(CUTOFF_DEVIATE), F.lit(False))
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~far)
    return judged.drop("__place", "group", "features", "centre", "precision")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(docs).select("doc_id", *counts, "base_failed", "kept", "distance")
