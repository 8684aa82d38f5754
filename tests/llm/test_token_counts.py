"""Token counts against the tokenizers library, text by text."""

import os
import random

import pytest

from postlens.llm.token_counts import count_tokens, whole_tokens

VOCABULARY = "byte_bpe_50k.json"
#: Pieces whose borders decide how a text is split: spaces of many kinds, contractions, digits, symbols, special strings.
PIECES = ["a", "b", " ", " ", "\n", "\t", "\r\n", "\x00", "\x1c", "\x85", " ", " ", "　", "​", "é", "²", "12", "3", "!!", "日本", "🙂"]
PIECES += ["'s", "'ll", " the", " hello", "<|endoftext|>", "x<|endoftext|>", "<|endoftext", "|>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_counts_equal_the_library(spark, path):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", " ", "a" * 50_000, "<|endoftext|>" * 3, " ".join(rng.choices(["alpha", "zqxv", "Straße"], k=400_000))]
    docs = spark.createDataFrame([(i, t, -1, None) for i, t in enumerate(texts)], "doc_id int, text string, n_tokens int, `a.b` int")
    library = Tokenizer.from_file(path)
    for r in count_tokens(docs, path, keep=["doc_id", "n_tokens", "a.b"]).collect():
        text = texts[r.doc_id] or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:80]
        assert r.n_bytes == len(text.encode())
    assert count_tokens(docs.limit(0), path).count() == 0


def test_other_kinds_of_vocabulary_are_refused(spark):
    from postlens.llm.token_counts import TokenCounter

    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), frozenset())


def test_entries_that_stay_whole(path):
    whole = whole_tokens(path)
    assert " the" in whole and "the" in whole and " the cat" not in whole
