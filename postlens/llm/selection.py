"""Language-model scores that tell which texts resemble a chosen part of the corpus.

Two character models, alike in every respect, are counted over the corpus: one over
the texts of a target set, one over all texts. A text's score is the difference of
their losses per character: below zero, the text is more like the target than like
the corpus at large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import staged, with_text_columns
from postlens.llm.wordhash import chunks, lower_ascii, text_bytes
from postlens.operators.lookup import broadcast_if_small

#: Characters (UTF-8 bytes) of the longest n-gram. All 256 byte values are the shared vocabulary.
ORDER = 4
#: Every task gets the losses of about this many of the most frequent n-grams; those of all others are joined.
COMMON_GRAMS = 1 << 20
#: Weight of the next shorter context, in observed characters.
BACKOFF = 8.0

_MODELS = ("target", "background")


@dataclass
class CharacterModels:
    """Both models' counts of each order's n-grams, and the losses of the most frequent n-grams of the longest order."""

    #: For each order a table of ``gram``, ``target`` and ``background``.
    counts: list[DataFrame]
    #: Characters in all, by model.
    totals: dict[str, int]
    #: Sorted n-grams, and the bits that each model needs for their last character.
    grams: np.ndarray
    losses: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The ``ORDER`` bytes up to each position as one number, the last one lowest; positions before the start count as zero bytes."""
    value = data.astype(np.uint32)
    for k in range(1, ORDER):
        value[k:] |= data[:-k].astype(np.uint32) << np.uint32(8 * k)
    return value


def _last(gram: Column, order: int) -> Column:
    return gram.bitwiseAND((1 << (8 * order)) - 1)


def _gram_losses(grams: DataFrame, counts: list[DataFrame], totals: dict[str, int]) -> DataFrame:
    """The bits that each model needs for the last character of each ``gram`` after those before it."""
    found = grams.select("gram")
    for order, table in enumerate(counts, 1):
        named = lambda role: table.select(F.col("gram").alias(f"{role}{order}"), *[F.col(m).alias(f"{role}{order}_{m}") for m in _MODELS])
        found = found.withColumn(f"gram{order}", _last(F.col("gram"), order)).join(named("gram"), f"gram{order}", "left")
        if order < ORDER:  # how often the characters before the last one occurred
            before = _last(F.shiftright("gram", 8), order)
            found = found.withColumn(f"before{order}", before).join(named("before"), f"before{order}", "left")
    losses = []
    for model in _MODELS:
        probability, context = F.lit(1 / 256), F.lit(totals[model])
        for order in range(1, ORDER + 1):
            seen = F.coalesce(f"gram{order}_{model}", F.lit(0))
            probability = (seen + BACKOFF * probability) / (F.greatest(context, seen) + BACKOFF)
            if order < ORDER:
                context = F.coalesce(f"before{order}_{model}", F.lit(0))
        losses.append((-F.log2(probability)).alias(model))
    return found.select("gram", *losses)


def _most_frequent(counted: DataFrame) -> DataFrame:
    """The most frequent n-grams, at most ``COMMON_GRAMS``."""
    step = F.floor(4 * F.log2("background"))
    least, n = None, 0
    for row in sorted(counted.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        n += row.n
        if n > COMMON_GRAMS:
            break
        least = row.step
    return counted.where(step >= least if least is not None else F.lit(False))


def _with_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, with line feeds before each so that no n-gram spans two; and their offsets."""
    data, offsets = text_bytes(texts)
    places = np.repeat(offsets[:-1], ORDER)
    return np.insert(lower_ascii(data), places, 10), offsets + ORDER * np.arange(len(offsets))


def fit_character_models(docs: DataFrame, target: str, text: str = "text") -> CharacterModels:
    """Count n-grams over every text, and apart over those where the boolean column ``target`` is true.

    Each task counts its own texts and sends one row per n-gram it met; nothing is sampled
    or cut off, and different n-grams never share a count.
    """
    def count(batches):
        for batch in batches:
            texts, wanted = batch.columns
            totals = np.zeros((2, 0), dtype=np.int64)
            seen = np.zeros(0, dtype=np.uint32)
            for part in chunks(texts):
                piece = texts[part]
                data, offsets = _with_starts(piece)
                in_target = np.repeat(wanted[part].to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
                grams, which = np.unique(_grams(data), return_inverse=True)
                fresh = np.stack([np.bincount(which[in_target], minlength=len(grams)), np.bincount(which, minlength=len(grams))])
                merged, which = np.unique(np.concatenate([seen, grams]), return_inverse=True)
                both = np.concatenate([totals, fresh], axis=1)
                totals = np.stack([np.bincount(which, weights=row, minlength=len(merged)).astype(np.int64) for row in both])
                seen = merged
            yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64)), pa.array(totals[0]), pa.array(totals[1])], names=["gram", "target", "background"])

    source = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(target, F.lit(False)).alias("wanted")).where("text <> ''")
    rows = source.mapInArrow(count, "gram long, target long, background long")
    sums = [F.sum("target").alias("target"), F.sum("background").alias("background")]
    counted = staged(rows.groupBy("gram").agg(*sums), "character-counts")
    shorter = [counted.groupBy(_last(F.col("gram"), order).alias("gram")).agg(*sums) for order in range(1, ORDER)]
    counts = [*(staged(table, "character-counts") for table in shorter), counted]
    totals = {m: n or 0 for m, n in counts[0].agg(*sums).first().asDict().items()}
    common = _gram_losses(_most_frequent(counted), counts, totals).toPandas().sort_values("gram")
    return CharacterModels(counts, totals, common["gram"].to_numpy(np.uint32), common[list(_MODELS)].to_numpy(np.float64))


def score_against_target(docs: DataFrame, models: CharacterModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` (bytes of text), the two losses in bits per token, and their difference ``score``.

    A null or empty text has no tokens and null losses and score.
    """
    shared = docs.sparkSession.sparkContext.broadcast((models.grams, models.losses))

    def compute(texts: pa.Array) -> list:
        known, losses = shared.value
        data, offsets = _with_starts(texts)
        sizes = np.diff(offsets) - ORDER
        # One n-gram more than there are stands for those that aren't known.
        losses = np.concatenate([losses, np.zeros((1, 2))])
        grams = _grams(data)
        places = np.searchsorted(known, grams)
        places[np.append(known, 0)[places] != grams] = len(known)
        inside = np.ones(len(data), dtype=bool)
        inside[(offsets[:-1, None] + np.arange(ORDER)).ravel()] = False
        places[~inside] = len(known)
        sums = np.add.reduceat(losses[places], offsets[:-1], axis=0) if len(texts) else np.zeros((0, 2))
        others = np.flatnonzero(inside & (places == len(known)))
        ends = np.searchsorted(others, offsets).astype(np.int32)
        return [sizes, sums[:, 0], sums[:, 1], pa.ListArray.from_arrays(ends, pa.array(grams[others].astype(np.int64)))]

    added = "n_tokens long, __target double, __background double, __others array<long>"
    scored = with_text_columns(docs, added, compute, text, keep).withColumn("__text", F.monotonically_increasing_id())
    scored = staged(scored.drop("target_loss", "background_loss", "score"), "character-losses")
    others = scored.select("__text", F.explode("__others").alias("gram")).groupBy("__text", "gram").agg(F.count(F.lit(1)).alias("n"))
    losses = _gram_losses(others.select("gram").distinct(), models.counts, models.totals)
    sums = [F.sum(F.col("n") * F.col(m)).alias(f"__other_{m}") for m in _MODELS]
    others = staged(others.join(losses, "gram").groupBy("__text").agg(*sums), "character-losses")
    scored = scored.join(broadcast_if_small(others), "__text", "left")
    for m in _MODELS:
        loss = (F.col(f"__{m}") + F.coalesce(f"__other_{m}", F.lit(0.0))) / F.col("n_tokens")
        scored = scored.withColumn(f"{m}_loss", F.when(F.col("n_tokens") > 0, loss))
    scored = scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
    return scored.drop("__text", "__others", *[f"__{side}{m}" for side in ("", "other_") for m in _MODELS])


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document resembles those rated good than the corpus at large."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    models = fit_character_models(docs.join(broadcast_if_small(good), "doc_id", "left"), "good")
    return score_against_target(docs, models, keep=["doc_id"])
