"""Stemmer-dependent jobs against a plain-Python computation over the same small tables."""

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from postlens import jobs
from tests import porter_oracle

FUSED = {"cannot", "gonna", "gotta", "wanna"}


def _weight(v: float) -> Decimal:
    return Decimal(repr(v / math.sqrt(v * v + 15))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module")
def brute(spark, small_dir):
    posts = jobs._posts(spark, small_dir).select("tweet_id", "keyword", "cleaned_text").collect()
    stops = {r.word for r in spark.read.parquet(f"{small_dir}/stop_words.parquet").collect()}
    lexicon = {r.word: r.valence for r in spark.read.parquet(f"{small_dir}/lexicon.parquet").collect()}
    tokens = {p.tweet_id: [t for t in re.findall("[a-z0-9]+", p.cleaned_text or "") if t not in stops] for p in posts}
    stem = {t: porter_oracle.stem(t) for ts in tokens.values() for t in ts}

    def stem_weight(s):
        pieces = [s[:3], s[3:]] if s in FUSED else [s]
        hits = [_weight(lexicon[p]) for p in pieces if len(p) >= 2 and p in lexicon]
        return sum(hits, Decimal(0)) if hits else None

    weights = {s: stem_weight(s) for s in set(stem.values())}
    scores = {}
    for tid, ts in tokens.items():
        scores[tid] = None if not ts else float(sum((weights[stem[t]] or Decimal(0) for t in ts), Decimal(0)))
    return {"posts": posts, "tokens": tokens, "stem": stem, "weights": weights, "scores": scores, "lexicon": lexicon}


def test_sentiment_scores(spark, small_dir, brute):
    got = {r.tweet_id: r.sentiment_score for r in jobs.sentiment_score(spark, small_dir).collect()}
    assert set(got) == set(brute["scores"])
    for tid, want in brute["scores"].items():
        if want is None:
            assert got[tid] is None
        else:
            assert got[tid] == pytest.approx(want, abs=1e-9)


def test_content_tokens(spark, small_dir, brute):
    got = {r.tweet_id: list(r.tokens) for r in jobs.content_tokens(spark, small_dir).collect()}
    assert got == brute["tokens"]


def test_stem_vocabulary(spark, small_dir, brute):
    n_posts = Counter(t for ts in brute["tokens"].values() for t in set(ts))
    got = {r.token: (r.stem, r.n_posts) for r in jobs.stem_vocabulary(spark, small_dir).collect()}
    assert got == {t: (brute["stem"][t], n) for t, n in n_posts.items()}


def test_token_sentiment(spark, small_dir, brute):
    got = {r.stem: r.weight for r in jobs.token_sentiment(spark, small_dir).collect()}
    want = {s: float(w) for s, w in brute["weights"].items() if w is not None}
    assert got == pytest.approx(want)


def test_lexicon_coverage(spark, small_dir, brute):
    occ, posts, hit = Counter(), defaultdict(set), defaultdict(bool)
    for tid, ts in brute["tokens"].items():
        for t in ts:
            s = brute["stem"][t]
            if brute["weights"][s] is None:
                occ[s] += 1
                posts[s].add(tid)
                hit[s] |= t in brute["lexicon"]
    got = {r.stem: (r.n_occurrences, r.n_posts, r.in_lexicon_unstemmed) for r in jobs.lexicon_coverage(spark, small_dir).collect()}
    assert got == {s: (occ[s], len(posts[s]), hit[s]) for s in occ}


def test_daily_sentiment_counts_add_up(spark, small_dir):
    rows = jobs.daily_sentiment_by_keyword(spark, small_dir).collect()
    total = sum(r.n_positive + r.n_negative + r.n_neutral + r.n_unscored for r in rows)
    assert total == jobs._posts(spark, small_dir).count()
