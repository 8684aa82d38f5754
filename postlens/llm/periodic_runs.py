"""Finding stretches of a text that repeat themselves word by word, and taking the repeats out.

A run is a stretch of words with a smallest period (words that far apart are equal) that is at
least twice the period long and can't be extended. All runs of a text are found with a dictionary of
basic factors: every stretch of 1, 2, 4, 8 ... words gets a number, equal stretches the same. Where a
stretch comes again within twice its length, the distance is a possible period; comparing
stretches of falling length then extends it both ways.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.texts import with_text_columns
from postlens.llm.wordhash import BASE, Words, hash_words, split_words, text_bytes

#: Least number of words in a run.
LEAST_LENGTH = 12
#: Length of the shortest stretches whose distances propose periods; with it all periods up to 8 are found.
SHORTEST = 4

RUNS = "array<struct<start:long,length:long,period:long>>"


@dataclass
class Factors:
    """Stretches of one length that occur more than once in their text.

    ``names`` has a number for the stretch at each word, -1 if it occurs once or doesn't fit.
    ``places`` are the others' positions, equal stretches together and in text order.
    """

    length: int
    names: np.ndarray
    places: np.ndarray


def _factors(length: int, total: int, places: np.ndarray, keys: np.ndarray) -> Factors:
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    fresh = np.ones(len(keys) + 1, dtype=bool)
    fresh[1:-1] = keys[1:] != keys[:-1]
    repeated = ~(fresh[:-1] & fresh[1:])
    names = np.full(total, -1, dtype=np.int32)
    names[places[repeated]] = np.cumsum(fresh[:-1])[repeated]
    return Factors(length, names, places[repeated])


def basic_factors(ids: np.ndarray) -> list[Factors]:
    """Repeated stretches of 1, 2, 4 ... words, each made of two of the length before, until none repeats."""
    total = len(ids)
    levels = [_factors(1, total, np.arange(total), ids)]
    while len(levels[-1].places):
        last = levels[-1]
        places = np.flatnonzero(last.names[: max(0, total - last.length)] >= 0)
        second = last.names[places + last.length]
        places, second = places[second >= 0], second[second >= 0]
        keys = last.names[places].astype(np.int64) << 32 | second
        levels.append(_factors(2 * last.length, total, places, keys))
    return levels[:-1]


def _proposals(factors: Factors, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and possible periods, from stretches that come again within twice their length.

    Repeats less than half a length apart follow each other at one distance, the period of
    the stretch itself: an arithmetic progression. Within one, that distance is the only
    candidate. Between progressions a run leads from its first word to the first member of a later
    one, or from last member to last member. At most three others lie within reach.
    """
    places, names, length = factors.places, factors.names[factors.places], factors.length
    new = np.ones(len(places), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (np.diff(places) > length // 2)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(places)) - 1
    first, last, name = places[begins], places[ends], names[begins]
    many = ends > begins
    at, period = [first[many]], [places[begins[many] + 1] - first[many]]
    of_place = np.cumsum(new) - 1
    for ahead in (1, 2, 3):
        g = np.flatnonzero(name[:-ahead] == name[ahead:]) if len(name) > ahead else np.zeros(0, np.int64)
        at.append(last[g])
        period.append(last[g + ahead] - last[g])
        reach = np.zeros(len(name), dtype=bool)
        reach[g] = True
        inside = np.flatnonzero(reach[of_place])
        start = places[inside]
        distance = first[of_place[inside] + ahead] - start
        begin = (distance <= 2 * length) & ((start == 0) | (ids[start - 1] != ids[start - 1 + distance]))
        at.append(start[begin])
        period.append(distance[begin])
    at, period = np.concatenate(at), np.concatenate(period)
    near = period <= 2 * length
    return at[near], period[near]


def find_runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a row of word numbers, by start and then period."""
    levels = basic_factors(ids)
    found = [_proposals(x, ids) for x in levels if x.length >= SHORTEST]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    at, period = (np.concatenate(x) for x in zip(*found, strict=True))
    start, end = at.copy(), at + period
    for level in reversed(levels):
        names, length = level.names, level.length
        ahead = np.minimum(end, len(ids) - 1)
        same = (end < len(ids)) & (names[ahead] >= 0) & (names[ahead] == names[ahead - period])
        end[same] += length
        before = np.maximum(start - length, 0)
        same = (start >= length) & (names[before] >= 0) & (names[before] == names[before + period])
        start[same] -= length
    size = end - start
    long = size >= np.maximum(LEAST_LENGTH, 2 * period)
    start, size, period = start[long], size[long], period[long]
    order = np.lexsort((period, size, start))
    start, size, period = start[order], size[order], period[order]
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (size[1:] != size[:-1])
    start, size, period = start[smallest], size[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    text_of = words.text_of()[kept]
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept]
    later = np.zeros(len(starts), dtype=np.int64)
    later[1:] = text_of[1:] == text_of[:-1]
    ends = np.cumsum(sizes + later)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts + sizes - ends, sizes + later)
    out = words.data[source] if len(source) else np.zeros(0, np.uint8)
    out[(ends - sizes - later)[later == 1]] = 32
    borders = np.concatenate([[0], ends])[np.searchsorted(text_of, np.arange(len(words.offsets)))]
    buffers = [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(out)]
    return pa.LargeStringArray.from_buffers(len(borders) - 1, buffers[1], buffers[2])


def _find(texts: pa.Array) -> list:
    words = split_words(*text_bytes(texts))
    text_of = words.text_of()
    # Words of different texts never count as equal, so no stretch leads from one into the next.
    start, size, period = find_runs(hash_words(words) + text_of.astype(np.uint64) * np.uint64(BASE))
    repeats = np.zeros(len(text_of) + 1, dtype=np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + size, -1)
    kept = np.cumsum(repeats[:-1]) == 0
    fields = [pa.array(start - words.offsets[text_of[start]]), pa.array(size), pa.array(period)]
    runs = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
    offsets = pa.array(np.searchsorted(start, words.offsets).astype(np.int32))
    return [pa.array(words.counts()), pa.ListArray.from_arrays(offsets, runs), _joined(words, kept).cast(pa.string())]


def periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed``: each text's periodic runs, and the text without their repeats.

    ``runs`` holds the start (a word's number from 0), length and smallest period in words of every run of
    at least ``LEAST_LENGTH`` words, by start and then period. ``collapsed`` has the words that no run holds
    after its first period, joined by single spaces. A null, empty or blank text has no words, no runs and an
    empty ``collapsed``. ``keep`` names the columns to carry along, all by default; one
    called like an added column is replaced. A text is worked on in one piece, with some 100 bytes
    of memory a word and level of length.
    """
    return with_text_columns(docs, f"n_words long, runs {RUNS}, collapsed string", _find, text, keep)


def summarize_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each text's longest run, with checksums of all its runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smaller period. Without runs the four columns
    of the longest are null.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    top = found.withColumn("longest", longest)
    return top.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
