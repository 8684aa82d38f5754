"""Tokenizing documents and packing them, in order, into training sequences.

Documents follow each other as one stream of tokens. Dynamic programming chooses
where the stream is cut into sequences so that padding plus a penalty for each text
that a cut truncates is least: nothing between documents, little between sentences,
more within one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from postlens.llm.texts import column
from postlens.llm.wordhash import WORD_START, chunks, hash_words, spaced_pieces, text_bytes

SEQUENCE_TOKENS = 1024
#: The token after each document.
END_OF_DOCUMENT = 0
#: Penalties, in tokens of padding, for a cut after a sentence and within one.
SENTENCE_CUT, INNER_CUT = 3, 12
#: Within a sentence, cuts may fall at every so many tokens.
INNER_STEP = 32

#: Bytes of text whose cuts are chosen together.
RUN_BYTES = 8 << 20
#: Bytes of text tokenized at a time; the more, the fewer words are tokenized again, but each takes some 30 bytes of memory.
TOKENIZED_BYTES = 2 << 20

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level BPE files write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class WordTokenizer:
    """Byte-level BPE that tokenizes each distinct word once.

    No token spans the place before a space that a word follows, so texts are cut there,
    and of all equal pieces in a run of texts only one goes through the merges.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        special = {x["content"]: x["id"] for x in known.get("added_tokens", [])}
        self.special = special
        self.special_pattern = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        to_byte = _byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in known["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def _tokens(self, data: bytes) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(data.decode()), dtype=np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with the end token after each, each text's offset, and where sentences end.

        The string of a special token is that token. It takes the place of the end token after the part before it.
        """
        ids, offsets, closing = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for part in chunks(texts, TOKENIZED_BYTES):
            fresh, places, ends = self._run(pc.fill_null(texts[part], ""))
            before = offsets[-1][-1]
            ids.append(fresh)
            offsets.append(places[1:] + before)
            closing.append(ends + before)
        return np.concatenate(ids), np.concatenate(offsets), np.concatenate(closing)

    def _run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.special:
            return self._between(texts)
        parts = pc.split_pattern_regex(texts, self.special_pattern)
        ids, offsets, closing = self._between(parts.flatten())
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
        for i in np.flatnonzero(np.diff(first) > 1).tolist():
            found = re.findall(self.special_pattern, texts[i].as_py())
            ids[offsets[first[i] + 1 : first[i + 1]] - 1] = [self.special[x] for x in found]
        return ids, offsets[first], closing

    def _between(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        pieces = spaced_pieces(data, offsets)
        _, first, which = np.unique(hash_words(pieces), return_index=True, return_inverse=True)

        # Pieces that start with a space can be tokenized end to end; a text's first piece can't.
        starts, ends = pieces.starts[first], pieces.ends[first]
        joint = (data[starts] == 32) & WORD_START[data[np.minimum(starts + 1, len(data) - 1)]] if len(data) else starts > 0
        order = np.argsort(~joint, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        raw = data.tobytes()
        spans = list(zip(starts[order].tolist(), ends[order].tolist(), strict=True))
        together = self._tokens(b"".join([raw[a:b] for a, b in spans[: joint.sum()]]))
        alone = [self._tokens(raw[a:b]) for a, b in spans[joint.sum() :]]
        known = np.concatenate([together, *alone])
        begins = np.searchsorted(np.cumsum(self.sizes[known]), np.concatenate([[0], np.cumsum((ends - starts)[order])]), side="left")
        begins[1:] += 1
        which = rank[which]

        sizes = np.diff(begins)[which]
        last = np.concatenate([[0], np.cumsum(sizes)])
        steps = np.arange(last[-1], dtype=np.int32)
        ids = np.full(last[-1] + len(texts), END_OF_DOCUMENT, dtype="<u4")
        text_of = pieces.text_of().astype(np.int32)
        ids[steps + np.repeat(text_of, sizes)] = known[steps + np.repeat((begins[:-1][which] - last[:-1]).astype(np.int32), sizes)]
        closing = _SENTENCE_END[data[pieces.ends - 1]]
        return ids, last[pieces.offsets] + np.arange(len(offsets)), (last[1:] + text_of)[closing]


def best_cuts(penalties: np.ndarray, limit: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where to cut a stream into sequences of at most ``limit`` tokens, its two ends included.

    ``penalties`` has the price of a cut before each position and at the end; a cut is only
    allowed where it is finite. The sum of padding and prices is least. As padding
    shrinks by one with each token, the best last cut for a position is the least of a sliding
    window, which a queue of rising values holds ready.
    """
    places = np.flatnonzero(np.isfinite(penalties)).tolist()
    prices = penalties[places].tolist()
    cost, before = 0.0, [0] * len(places)
    queue, values, head = [0], [0.0], 0
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[head]] < place - limit:
            head += 1
        before[j] = queue[head]
        value = values[head] + limit + prices[j]  # cost of the cuts up to here, plus the place
        while len(queue) > head and values[-1] >= value:
            queue.pop()
            values.pop()
        queue.append(j)
        values.append(value)
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = before[j]
        cuts.append(places[j])
    return np.array(cuts[::-1])


PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every text and pack the tokens into sequences of at most ``SEQUENCE_TOKENS``.

    One row per piece of a document: the document's ``key``; ``start``, its tokens before
    the piece; ``length`` and ``ids``, the tokens as little-endian unsigned 32-bit numbers; ``doc_tokens``,
    those of the whole document with the end token; and the piece's sequence and place there. A
    null or empty text is a lone end token. Documents stay in the order of the input's
    partitions; only the last sequence of a partition may be short. ``vocabulary`` is the path
    of a byte-level BPE file that every executor can read.
    """
    source = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))
    schema = StructType([docs.select(column(key)).schema[0], *StructType.fromDDL(PIECE)])
    key_type = to_arrow_type(schema[0].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary)
        sequence = TaskContext.get().partitionId() << 32
        # What is left of the last sequence: its documents' keys, their tokens before it and in all, and the ids.
        keys, before, totals = pa.array([], key_type), np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids, borders, price = np.zeros(0, "<u4"), np.zeros(1, np.int64), np.zeros(0)

        def rows(cuts: np.ndarray) -> pa.RecordBatch:
            starts = np.union1d(borders, cuts)
            starts, ends = starts[:-1], starts[1:]
            inside = ends <= cuts[-1]
            starts, ends = starts[inside], ends[inside]
            doc = np.searchsorted(borders, starts, side="right") - 1
            window = np.searchsorted(cuts, starts, side="right") - 1
            places = pa.py_buffer((np.append(starts, ends[-1:]) * 4).astype(np.int32))
            values = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, places, pa.py_buffer(ids)])
            columns = [starts - borders[doc] + before[doc], ends - starts, values, totals[doc], sequence + window, starts - cuts[window]]
            return pa.RecordBatch.from_arrays([keys.take(pa.array(doc)), *map(pa.array, columns)], names=schema.names)

        for batch in batches:
            for part in chunks(batch.column("text"), RUN_BYTES):
                fresh, offsets, closing = tokenizer(batch.column("text")[part])
                costs = np.full(len(fresh) + 1, np.inf)
                costs[::INNER_STEP] = INNER_CUT
                costs[closing] = SENTENCE_CUT
                costs[offsets] = 0
                keys = pa.concat_arrays([keys, batch.column("key")[part].cast(key_type)])
                before = np.concatenate([before, np.zeros(len(offsets) - 1, np.int64)])
                totals = np.concatenate([totals, np.diff(offsets)])
                borders = np.concatenate([borders[:-1], len(ids) + offsets])
                price, ids = np.concatenate([price, costs]), np.concatenate([ids, fresh])
                cuts = best_cuts(price)
                if len(cuts) > 2:
                    yield rows(cuts[:-1])
                    sequence += len(cuts) - 2
                    rest = int(cuts[-2])
                    doc = int(np.searchsorted(borders, rest, side="right")) - 1
                    before = before[doc:].copy()
                    before[0] += rest - borders[doc]
                    keys, totals, ids, price = keys[doc:], totals[doc:], ids[rest:], price[rest:]
                    borders = np.concatenate([[0], borders[doc + 1 :] - rest])
                price = price[:-1]
        if len(ids):
            yield rows(np.array([0, len(ids)]))

    return source.mapInArrow(pack, schema)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document, each piece's ids given as a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
