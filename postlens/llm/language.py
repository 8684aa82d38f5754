"""Language identification for texts that may mix languages.

Each language has a model of byte 4-grams. A text is cut into stretches of a few
words, and expectation-maximisation estimates which share of them each language
wrote. The languages that a text is said to hold are the set with the best
penalised likelihood: a further language has to explain the text so much better
that it pays for its extra parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import with_text_columns
from postlens.llm.wordhash import text_bytes

UNKNOWN = "und"
SLOT_BITS = 16
#: Words of a stretch that is taken to be in one language.
STRETCH_WORDS = 8
EM_STEPS = 6

_SPACE = 32
_LETTERS = np.full(256, _SPACE, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Log-probability of each 4-gram slot (rows) in each language (columns)."""

    languages: list[str]
    table: np.ndarray


def _letter_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one space before each word, and where each text starts."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = _LETTERS[data]
    space = letters == _SPACE
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    places = np.concatenate([[0], np.cumsum(keep)])
    return letters[keep], places[offsets]


def _slots(stream: np.ndarray) -> np.ndarray:
    """The slot of each run of four bytes."""
    n = max(0, len(stream) - 3)
    value = np.zeros(n, dtype=np.uint32)
    for k in range(4):
        value = (value << np.uint32(8)) | stream[k : k + n]
    return (value * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count 4-grams per language over every labelled text.

    Rows without a text or a language teach nothing. What reaches the driver is one
    table of fixed size per language. Raises ValueError if no row has both.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.columns
            for value in pc.unique(langs).to_pylist():
                chosen = texts.filter(pc.equal(langs, value))
                for begin in range(0, len(chosen), 1000):
                    stream, _ = _letter_stream(chosen.slice(begin, 1000))
                    seen = np.bincount(_slots(stream), minlength=1 << SLOT_BITS)
                    totals[value] = totals.get(value, 0) + seen
        for value, seen in totals.items():
            slots = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(seen[slots], pa.int64())],
                names=["lang", "slot", "n"],
            )

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    rows = labelled.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    if found.empty:
        raise ValueError("no labelled text to learn languages from")
    languages = sorted(found["lang"].unique())
    counts = np.zeros((1 << SLOT_BITS, len(languages)))
    counts[found["slot"], found["lang"].map({x: i for i, x in enumerate(languages)})] = found["n"]
    counts += 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixtures(likelihood: np.ndarray, starts: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text among its allowed languages, and its log-likelihood under them."""
    counts = np.diff(np.append(starts, len(owner)))[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        parts = likelihood * shares[owner]
        parts /= parts.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(parts, starts, axis=0) / counts
    fit = np.log((likelihood * shares[owner]).sum(axis=1) + 1e-30)
    return shares, np.add.reduceat(fit, starts)


def language_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Each text's share of each language, zero for those outside its chosen set and for texts without letters."""
    stream, offsets = _letter_stream(texts)
    result = np.zeros((len(texts), len(model.languages)))
    scores = model.table[_slots(np.append(stream, np.full(3, _SPACE, np.uint8)))]
    words = np.flatnonzero((stream == _SPACE) & (np.append(stream[1:], _SPACE) != _SPACE))
    words = np.union1d(words, offsets[:-1][np.diff(offsets) > 0])
    text_of = np.searchsorted(offsets, words, side="right") - 1
    rank = np.arange(len(words)) - np.searchsorted(words, offsets)[text_of]
    stretches = words[rank % STRETCH_WORDS == 0]
    if not len(stretches):
        return result
    owner = text_of[rank % STRETCH_WORDS == 0]
    logs = np.add.reduceat(scores, stretches, axis=0)
    top = logs.max(axis=1, keepdims=True)
    likelihood = np.exp(logs - top)
    texts_with_words, starts, owner = np.unique(owner, return_index=True, return_inverse=True)
    size = np.diff(np.append(starts, len(owner)))
    n = len(model.languages)
    shares, _ = _mixtures(likelihood, starts, owner, np.ones((len(starts), n)))
    order = np.argsort(-shares, axis=1, kind="stable")
    rank_of = np.argsort(order, axis=1)
    best = np.full(len(starts), -np.inf)
    chosen = np.zeros_like(shares)
    for languages in range(1, n + 1):
        tried, fit = _mixtures(likelihood, starts, owner, (rank_of < languages).astype(float))
        value = fit - (languages - 1) * (np.log(size) / 2 + np.log(n))
        better = value > best
        chosen[better], best[better] = tried[better], value[better]
        if not better.any():
            break
    result[texts_with_words] = chosen
    result[~pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)] = 0
    return result


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` (the main language), ``score`` (its share of the text) and ``languages`` (all found).

    A null text, an empty one and one without letters get ``und``, score 0 and no
    languages. Equal shares go to the language that sorts first. Only the text is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        names = np.array(shared.value.languages + [UNKNOWN], dtype=object)
        shares = language_shares(texts, shared.value)
        top = np.where(shares.any(axis=1), shares.argmax(axis=1), len(names) - 1)
        found = [[names[i] for i in np.flatnonzero(row > 0)] for row in shares]
        return [names[top], np.clip(shares.max(axis=1), 0, 1), found]

    return with_text_columns(docs, "lang_pred string, score double, languages array<string>", compute, text, keep)


def identify_held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document by a model that never saw a fifth of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])
