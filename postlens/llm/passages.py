"""Finding passages that repeat across documents, wherever they stand in a text.

Paragraphs, as their line ends part them, are compared whole, however short. But a pasted passage
seldom keeps to the paragraphs around it. So texts are also cut by content: of every few
neighbouring word positions, the one whose next words have the least hash starts a piece of fixed
length. Two texts that share a passage thus share a whole piece of it. Both are banded by MinHash,
colliding ones are verified by exact Jaccard similarity, and of each connected group the first stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.similarity import similar_groups
from postlens.llm.texts import column, staged, with_text_columns
from postlens.llm.wordhash import hash_windows, hash_words, lower_ascii, mix, shingles, split_words, text_bytes
from postlens.operators.lookup import BROADCAST_ROWS, broadcast_if_small

#: Every shared passage of this many words is found, wherever it stands.
PASSAGE_WORDS = 50
PIECE_WORDS = 30
SHINGLE_WORDS = 5
#: Least Jaccard similarity of two linked paragraphs, in percent.
SIMILARITY = 80
#: Four bands of two minimum hashes meet for 98 of 100 pairs at the least similarity.
BANDS, ROWS = 4, 2

_STARTS = PASSAGE_WORDS - PIECE_WORDS + 1
_PIECE_SHINGLES = PIECE_WORDS - SHINGLE_WORDS + 1


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """Least or greatest of each element and the ``width - 1`` after it; the last ones see fewer."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = choose(out[:-step], out[step:])
        done += step
    return out


def _bands(members: np.ndarray, begins: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The bands of the shingle sets that begin at these places of ``members``; only sets of the same ``first`` value meet."""
    bands = np.repeat(first[:, None], BANDS, axis=1)
    for k in range(BANDS * ROWS if len(begins) else 0):
        factor = mix(np.array([k + 1], dtype=np.uint64)) | np.uint64(1)
        bands[:, k // ROWS] = mix(bands[:, k // ROWS] + np.minimum.reduceat(members * factor, begins) + np.uint64(k // ROWS))
    return bands


def _sums(members: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A checksum of the shingles from each of these places of ``members`` to the next, whatever their order."""
    return mix(np.add.reduceat(mix(members), begins)) if len(begins) else np.zeros(0, np.uint64)


def _once(members: np.ndarray) -> np.ndarray:
    """Each row's distinct members in order, repeats as zeros."""
    members = np.sort(members, axis=1)
    members[:, 1:][members[:, 1:] == members[:, :-1]] = 0
    return members


def _paragraphs(texts: pa.Array) -> list:
    """Start and length in words of each text's paragraphs, a checksum of their shingles, and each of their bands."""
    data, offsets = text_bytes(texts)
    borders = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    words = split_words(lower_ascii(data), borders)
    members, begins = shingles(words, SHINGLE_WORDS)
    filled = np.flatnonzero(words.counts())
    owner = np.searchsorted(offsets, borders[filled], side="right") - 1
    starts = words.offsets[filled] - np.searchsorted(words.starts, offsets)[owner]
    bands = _bands(members, begins[filled], np.zeros(len(filled), dtype=np.uint64))
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    hashes = [_sums(members, begins[filled]), *bands.T]
    lists = [starts.astype(np.int32), words.counts()[filled].astype(np.int32), *(np.ascontiguousarray(h).view(np.int64) for h in hashes)]
    return [pa.ListArray.from_arrays(ends, pa.array(v)) for v in lists]


def _pieces(texts: pa.Array) -> list:
    """Word positions where pieces start, the hash of the words there, and a checksum of each piece's distinct shingles.

    Texts shorter than a passage have none.
    """
    data, offsets = text_bytes(texts)
    words = split_words(lower_ascii(data), offsets)
    runs = hash_windows(hash_words(words), SHINGLE_WORDS)
    owner, counts = words.text_of()[: len(runs)], words.counts()
    at = np.arange(len(runs)) - words.offsets[owner]
    whole = at + PASSAGE_WORDS <= counts[owner]
    least = np.where(whole, _sliding(runs, _STARTS, np.minimum), 0) if len(runs) else runs
    # A position is the least of some window if the greatest least value around it is its own.
    chosen = np.flatnonzero(_sliding(least[::-1], _STARTS, np.maximum)[::-1] == runs) if len(runs) else at
    chosen = chosen[at[chosen] + PIECE_WORDS <= counts[owner[chosen]]]
    ends = np.searchsorted(owner[chosen], np.arange(len(texts) + 1)).astype(np.int32)
    members = _once(runs[chosen[:, None] + np.arange(_PIECE_SHINGLES)])
    sums = ~_sums(members.ravel(), np.arange(len(chosen)) * _PIECE_SHINGLES)
    lists = [at[chosen].astype(np.int32), runs[chosen].view(np.int64), sums.view(np.int64)]
    return [pa.ListArray.from_arrays(ends, pa.array(v)) for v in lists]


def _sketches(docs: DataFrame) -> DataFrame:
    """The shingle set and the bands of each of a text's ``spans`` (``start``, ``words``, ``piece`` and checksum ``id``)."""

    def sketch(batches):
        for batch in batches:
            for i in range(len(batch)):
                data, offsets = text_bytes(batch.column("text")[i : i + 1])
                hashes = hash_words(split_words(lower_ascii(data), offsets))
                runs = hash_windows(hashes, SHINGLE_WORDS)
                start, length, piece, ids = (x.to_numpy(zero_copy_only=False) for x in batch.column("spans")[i : i + 1].flatten().flatten())
                inside = start + length <= len(hashes)
                start, length, piece, ids = start[inside], length[inside], piece[inside], ids[inside]
                sizes = length - SHINGLE_WORDS + 1
                ends = np.concatenate([[0], np.cumsum(sizes)])
                owner = np.repeat(np.arange(len(start)), sizes)
                members = runs[np.arange(ends[-1]) - ends[owner] + start[owner]]
                # Only pieces that start alike meet, so that no text meets itself a few words on.
                bands = _bands(members, ends[:-1], np.where(piece, members[ends[:-1]], np.uint64(0)))
                sums = _sums(members, ends[:-1])
                members = members[np.lexsort((members, owner))]
                fresh = np.ones(len(members), dtype=bool)
                fresh[1:] = (members[1:] != members[:-1]) | (owner[1:] != owner[:-1])
                sums = np.where(piece, ~_sums(np.where(fresh, members, np.uint64(0)), ends[:-1]), sums).view(np.int64)
                limits = np.concatenate([[0], np.cumsum(fresh)])[ends].astype(np.int32)
                sketches = pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids),
                        pa.ListArray.from_arrays(limits, pa.array(members[fresh].view(np.int64))),
                        pa.ListArray.from_arrays(np.arange(len(start) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel().view(np.int64))),
                    ],
                    names=["id", "members", "bands"],
                )
                # The checksum tells texts apart that have the same key.
                yield sketches.filter(pa.array(sums == ids))

    return docs.select("text", "spans").mapInArrow(sketch, "id long, members array<long>, bands array<long>")


def _shared(places: DataFrame, mark: str) -> DataFrame:
    """Those of the places whose ``mark`` occurs elsewhere too."""
    met = places.groupBy(mark).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(mark)
    return places.join(broadcast_if_small(staged(met, "shared-marks")), mark)


def _firsts(places: DataFrame, group: str) -> DataFrame:
    """The first place of each group: smallest key, then position."""
    return places.groupBy(group).agg(F.min(F.struct("key", "start", "words")).alias("first"))


def _similar_spans(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Components (``node``, ``component``) of similar spans, by their checksums; ``firsts`` has a place of each."""
    firsts = staged(firsts, "compared-spans")
    spans = firsts.groupBy("first.key").agg(F.collect_list(F.struct("first.start", "first.words", "piece", "id")).alias("spans"))
    # A text may have thousands of spans, so they are what must be few, not the texts.
    spans = F.broadcast(spans) if firsts.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else spans
    found = staged(_sketches(docs.join(spans, "key")), "span-sketches")
    buckets = staged(_shared(found.select("id", F.explode("bands").alias("bucket")), "bucket"), "span-buckets")
    wanted = broadcast_if_small(staged(buckets.select("id").distinct(), "span-candidates"))
    return staged(similar_groups(buckets, found.join(wanted, "id", "left_semi").select("id", "members"), SIMILARITY), "span-groups")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Paragraphs that repeat, and pieces of PIECE_WORDS words of longer passages that do, one row each.

    Returns the key, ``start`` (words of the text before it), ``words`` (its length), ``first_key`` and ``first_start``
    (the first of its group: smallest key, then position) and ``removed``, false for the first itself and for
    paragraphs of fewer than SHINGLE_WORDS words, which mostly end prose that others happen to end alike. Spans
    may overlap, as a repeated paragraph may hold repeated pieces. A-Z is compared in lower case. Paragraphs
    end at line ends and may have any length from one word on; texts of fewer than PASSAGE_WORDS words have no
    pieces. A text without repeated ones has no row. Keys should be unique.

    Equal spans are told by a checksum, so that only one of them is compared with others.
    """
    docs = docs.select(column(key).alias("key"), column(text).alias("text")).where("key is not null")
    pieces = with_text_columns(docs, "start array<int>, mark array<long>, id array<long>", _pieces, keep=["key"])
    pieces = staged(pieces.where(F.size("start") > 0), "pieces").select("key", F.inline(F.arrays_zip("start", "mark", "id")))
    pieces = staged(_shared(pieces, "mark").select("key", "start", F.lit(PIECE_WORDS).alias("words"), "id", "mark"), "shared-pieces")
    several = pieces.groupBy("mark").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least <> most").select("mark")
    near = _firsts(pieces.join(broadcast_if_small(staged(several, "piece-marks")), "mark"), "id").withColumn("piece", F.lit(True))

    bands = [f"band{k}" for k in range(BANDS)]
    schema = "start array<int>, words array<int>, id array<long>, " + ", ".join(f"{b} array<long>" for b in bands)
    whole = staged(with_text_columns(docs, schema, _paragraphs, keep=["key"]).where(F.size("start") > 0), "paragraphs")
    whole = whole.select("key", F.inline(F.arrays_zip("start", "words", "id", *bands)))
    # Equal shingles have equal bands. Shorter paragraphs have a single shingle that no longer one has.
    count = F.count(F.lit(1)).alias("n")
    classes = staged(whole.groupBy("id").agg(count, F.min("words").alias("words"), *[F.min(b).alias(b) for b in bands]), "paragraph-classes")
    alike = classes.where(F.col("words") >= SHINGLE_WORDS).select("id", F.explode(F.array(*bands)).alias("bucket"))
    alike = staged(_shared(alike, "bucket").select("id").distinct(), "paragraph-candidates")
    whole = whole.select("key", "start", "words", "id")
    near = near.union(_firsts(whole.join(broadcast_if_small(alike), "id"), "id").withColumn("piece", F.lit(False)))
    groups = broadcast_if_small(_similar_spans(docs, near).withColumnRenamed("node", "id"))

    again = pieces.groupBy("id").agg(count).union(classes.select("id", "n")).join(groups, "id", "left").where("n > 1 or component is not null")
    again = staged(again.select("id", F.coalesce("component", "id").alias("component")), "repeated-classes")
    found = pieces.drop("mark").union(whole).join(broadcast_if_small(again), "id")
    found = staged(found.select("component", "key", "start", "words"), "repeated-spans")
    place = F.struct("key", "start", "words")
    return found.join(broadcast_if_small(staged(_firsts(found, "component"), "first-spans")), "component").select(
        F.col("key").alias(key),
        "start",
        "words",
        F.col("first.key").alias("first_key"),
        F.col("first.start").alias("first_start"),
        ((place != F.col("first")) & (F.col("words") >= SHINGLE_WORDS)).alias("removed"),
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
