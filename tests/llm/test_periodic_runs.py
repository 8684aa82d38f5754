"""Periodic runs against trying every period at every place."""

import hashlib
import itertools
import random
import re

import numpy as np

from postlens.llm.periodic_runs import find_runs, periodic_runs, summarize_runs


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive(rng):
    kinds, size = rng.choice((2, 2, 3, 5)), rng.randint(1, 150)
    words = [rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
    while len(words) < size:
        a = rng.randrange(len(words))
        words += rng.choice((words[a : a + rng.randint(1, 20)] * rng.randint(1, 4), words, [rng.randrange(kinds)]))
    return words[:400]


def test_all_rows_of_two_words():
    for words in itertools.product((0, 1), repeat=13):
        assert list(zip(*(x.tolist() for x in find_runs(np.array(words))), strict=True)) == _plain_runs(words)


def test_repetitive_texts(spark):
    rng = random.Random(3)
    texts = ["".join(f"{w}{rng.choice((' ', '  ', chr(10), ' ' + chr(9)))}" for w in _repetitive(rng)) for _ in range(400)]
    texts += [None, "", " \n", "é", "x y " * 20, "ab " * 200_000]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id int, text string, `a.b` string, runs int")
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "a.b", "n_words", "runs", "collapsed"]
    digests = {r.doc_id: r for r in summarize_runs(found).collect()}
    for r in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        expected = _plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {i for s, n, p in expected for i in range(s + p, s + n)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert [tuple(x) for x in r.runs] == expected and r.n_words == len(words) and r.collapsed == collapsed
        top = min(expected, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        d = digests[r.doc_id]
        assert (d.n_runs, d.start, d.length, d.period) == (len(expected), *top)
        assert d.exponent_milli == (1000 * top[1] // top[2] if expected else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in expected).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
