"""Toxicity scores from a sparse logistic regression over hashed words, word pairs and skip-grams.

The follow-the-regularised-leader (FTRL-proximal) learner gives each feature its own
learning rate and, through its L1 penalty, leaves most weights at zero, so a model is
a short list that fits every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import staged, with_text_columns
from postlens.llm.wordhash import BASE, hash_words, mix, split_words, text_bytes

SLOT_BITS = 20
#: Most labelled texts of each class that a model learns from.
MAX_ROWS_PER_CLASS = 10_000
EPOCHS = 6
TOXIC_SCORE = 0.7
#: Features in fewer of the texts learned from are left out; the L1 penalty would drop nearly all of them.
MIN_TEXTS = 3

#: FTRL-proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.0

#: Words are runs of ASCII letters, digits and all other characters beyond ASCII.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


@dataclass
class ToxicityModel:
    """The intercept, and the slots with a weight."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every word, pair of neighbours and pair with one word between, and the text of each."""
    words = split_words(*text_bytes(pc.utf8_lower(texts)), _BETWEEN)
    hashes, owner = hash_words(words), words.text_of()
    slots, texts_of = [hashes], [owner]
    for step in (1, 2):
        together = owner[:-step] == owner[step:]
        pairs = mix(hashes[:-step] * np.uint64(BASE) + hashes[step:] + np.uint64(step))
        slots.append(pairs[together])
        texts_of.append(owner[:-step][together])
    return (np.concatenate(slots) >> np.uint64(64 - SLOT_BITS)).astype(np.int32), np.concatenate(texts_of)


def _learn(examples: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights by slot, the last one the intercept's, after some passes over the examples."""
    size = (1 << SLOT_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    common = np.bincount(np.concatenate([slots for _, slots in examples]), minlength=size) >= MIN_TEXTS
    examples = [(label, np.append(slots[common[slots]], size - 1)) for label, slots in examples]

    def weights(at):
        gradient = z[at]
        shrunk = np.sign(gradient) * np.maximum(np.abs(gradient) - np.where(at == size - 1, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for label, at in examples:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            squared = n[at]
            n[at] += error * error
            z[at] += error - (np.sqrt(n[at]) - np.sqrt(squared)) / ALPHA * w
    all_weights = weights(np.arange(size))
    used = np.flatnonzero(all_weights)
    return used, all_weights[used]


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from labelled texts, at most ``MAX_ROWS_PER_CLASS`` of each class.

    Which ones is settled by a hash of the key, so a rerun picks the same. Rows without
    a label or a text are left out. Raises ValueError if either class is missing.
    """
    known = labels.select(F.col(key), F.col(label).cast("int").alias("label")).dropna()
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(MAX_ROWS_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    chosen = staged(chosen, "toxicity-rows")
    texts = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(chosen), key)

    def compute(part: pa.Array) -> list:
        slots, owner = _grams(part)
        unique = np.unique((owner.astype(np.int64) << SLOT_BITS) | slots)
        ends = np.searchsorted(unique >> SLOT_BITS, np.arange(len(part) + 1))
        return [pa.LargeListArray.from_arrays(ends, unique & ((1 << SLOT_BITS) - 1)).cast(pa.list_(pa.int32()))]

    examples = with_text_columns(texts, "slots array<int>", compute, text, [key, "label"])

    def train(batches):
        rows = []
        for batch in batches:
            slots = batch.column("slots")
            flat, ends = slots.values.to_numpy(), slots.offsets.to_numpy()
            rows += [(y, flat[a:b]) for y, a, b in zip(batch.column("label").to_pylist(), ends[:-1], ends[1:], strict=True)]
        if len({y for y, _ in rows}) == 2:
            used, weights = _learn(rows)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights)], names=["slot", "weight"])

    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64(key, F.lit(1)), key)
    found = ordered.select("label", "slots").mapInArrow(train, "slot int, weight double").toPandas()
    if found.empty:
        raise ValueError("labelled texts of both classes are needed")
    slots, weights = found["slot"].to_numpy(), found["weight"].to_numpy()
    inner = slots < 1 << SLOT_BITS
    return ToxicityModel(float(weights[~inner].sum()), slots[inner], weights[inner])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for likelier toxic texts, and ``predicted``, 1 from ``TOXIC_SCORE`` on.

    Whole texts are scored, each feature counting once however often it occurs. Null and
    empty texts get the score of a text without any telling feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        slots, owner = _grams(texts)
        table = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        table[shared.value.slots] = shared.value.weights
        telling = np.flatnonzero(table[slots])
        seen = np.unique((owner[telling].astype(np.int64) << SLOT_BITS) | slots[telling])
        total = np.bincount(seen >> SLOT_BITS, weights=table[seen & ((1 << SLOT_BITS) - 1)], minlength=len(texts))
        score = 1 / (1 + np.exp(-np.clip(total + shared.value.intercept, -30, 30)))
        return [score, (score >= TOXIC_SCORE).astype(np.int32)]

    return with_text_columns(docs, "score double, predicted int", compute, text, keep)


def score_held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model that learned nothing from the labels of a third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])
