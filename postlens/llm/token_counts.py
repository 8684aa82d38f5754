"""Counting the tokens of texts without tokenizing most of them.

A byte-level BPE vocabulary splits a text into words before any merging. Most words are vocabulary
entries that come out of the merges whole; which ones do is proved once, by tokenizing the
vocabulary itself. Such words count as one token without further work, and only the
others go through the merges.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import column, with_text_columns
from postlens.llm.wordhash import byte_table, hash_words, spaced_pieces, text_bytes

#: Tokens beyond which a document doesn't fit one training sequence.
SEQUENCE_TOKENS = 1024

#: How byte-level BPE splits a text of ASCII characters into words.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^A-Za-z0-9 \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
_PLAIN = byte_table(bytes(range(128)))

#: Words whose merges a task remembers.
REMEMBERED_WORDS = 1 << 16


def whole_tokens(path: str) -> frozenset[str]:
    """The entries of a vocabulary file that come back as one token when tokenized alone.

    Those that are not whole characters are left out, as no word of a text equals them.
    """
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    entries = [(i, library.decode([i], skip_special_tokens=False)) for i in library.get_vocab(with_added_tokens=False).values()]
    readable = [x for x in entries if "\ufffd" not in x[1]]
    alone = library.encode_batch([text for _, text in readable], add_special_tokens=False)
    return frozenset(text for (i, text), found in zip(readable, alone, strict=True) if found.ids == [i])


def _byte_names() -> dict[int, str]:
    """The printable character that byte-level BPE files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the tokenizers library gives them for a byte-level BPE file."""

    def __init__(self, path: str, whole: frozenset[str]):
        import json

        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        parts = json.loads(library.to_str())
        before = parts["pre_tokenizer"] or {}
        special = parts["added_tokens"]
        if parts["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level BPE file")
        if any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in special):
            raise ValueError(f"{path} has special tokens that take in what is around them")
        names = sorted((x["content"] for x in special), key=len, reverse=True)
        self.special = "|".join(map(re.escape, names))
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.whole = whole
        names, tokenize = _byte_names(), library.model.tokenize
        self.merged = lru_cache(REMEMBERED_WORDS)(lambda word: len(tokenize(word.encode().decode("latin-1").translate(names))))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a special token's string is one token, a null has none."""
        texts = pc.fill_null(texts, "")
        if not self.special:
            return self._between(texts)
        parts = pc.split_pattern_regex(texts, self.special)
        counts = np.concatenate([[0], np.cumsum(self._between(parts.flatten()) + 1)])
        sizes = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
        return np.diff(counts[sizes]) - 1

    def _words(self, piece: str, plain: bool) -> list[str]:
        """The words that are merged apart; the library splits pieces beyond ASCII."""
        return ASCII_WORDS.findall(piece) if plain else [piece[a:b] for _, (a, b) in self.split(piece)]

    def _between(self, texts: pa.Array) -> np.ndarray:
        """Tokens of texts without special tokens. Of equal pieces, only one is split into words."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), dtype=np.int64)
        pieces = spaced_pieces(data, offsets)
        _, first, which = np.unique(hash_words(pieces), return_index=True, return_inverse=True)
        starts, ends = pieces.starts[first], pieces.ends[first]
        others = np.concatenate([[0], np.cumsum(~_PLAIN[data])])
        plain = others[starts] == others[ends]
        raw, whole, merged = data.tobytes(), self.whole, self.merged
        sizes = np.array(
            [
                sum([1 if word in whole else merged(word) for word in self._words(raw[a:b].decode(), ascii_only)])
                for a, b, ascii_only in zip(starts.tolist(), ends.tolist(), plain.tolist(), strict=True)
            ]
        )
        return np.diff(np.concatenate([[0], np.cumsum(sizes[which])])[pieces.offsets])


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the size of each whole text in UTF-8 bytes and in tokens.

    A null or empty text has none of either. ``vocabulary`` is the path of a byte-level BPE file
    that every executor can read. ``keep`` names the columns to carry along, all by default; a column
    called like one of the two is replaced.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(vocabulary))
    counters: list[TokenCounter] = []

    def count(texts: pa.Array) -> list:
        if not counters:
            counters.append(TokenCounter(vocabulary, whole.value))
        return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), counters[0](texts)]

    return with_text_columns(docs, "n_bytes long, n_tokens long", count, text, keep)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=["doc_id"])
    return counted.select(column("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))
