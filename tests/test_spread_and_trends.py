"""Influence, repost cascades, trending words and the reconciliation of an ingest, on made-up archives."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from postlens.operators.cascades import repost_cascades
from postlens.operators.influence import account_influence, repost_votes
from postlens.operators.ingest import ingest_posts
from postlens.operators.reconcile import UnaccountedRows, reconcile_ingest
from postlens.operators.trends import trending_words
from postlens.schema import STATUS

NOW = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _statuses(spark, rows):
    """(id, user id, id of the reposted status or None, text, hours until the fetch) as landed rows."""
    return spark.createDataFrame(
        [
            {
                "id": i, "full_text": text, "user": {"id": user, "screen_name": f"u{user}", "followers_count": 1},
                "retweeted_status": None if source is None else {"id": source}, "fetched_at": NOW + dt.timedelta(hours=hours),
            }
            for i, user, source, text, hours in rows
        ],
        STATUS,
    )


def test_influence_equals_a_dense_solution(spark):
    rng = random.Random(2)
    originals = [(i, rng.choice([0, 0, 0, *range(12)]), None, "tea", 0) for i in range(60)]
    reposts = [(100 + i, rng.randrange(15), rng.choice([*range(60), *range(100, 100 + i), 999]), "tea", 0) for i in range(150)]
    rows = originals + reposts + [(7, 14, None, "tea", 1), (100, 3, 5, "tea", 2), (100, 3, 5, "tea", 2), (300, None, 5, "tea", 0)]
    found = {r.user_id: r for r in account_influence(repost_votes(_statuses(spark, rows))).collect()}

    latest = {}
    for row in sorted(rows, key=lambda r: r[4]):
        latest[row[0]] = row
    votes = Counter(
        (r[1], latest[r[2]][1]) for r in latest.values() if r[2] in latest and None not in (r[1], latest[r[2]][1]) and r[1] != latest[r[2]][1]
    )
    users = sorted({u for pair in votes for u in pair})
    at = {u: k for k, u in enumerate(users)}
    passed = np.zeros((len(users), len(users)))
    for (voter, author), n in votes.items():
        passed[at[author], at[voter]] = n
    cast = passed.sum(axis=0)
    passed = np.where(cast > 0, passed / np.where(cast > 0, cast, 1), 1 / len(users))
    exact = np.linalg.solve(np.eye(len(users)) - 0.85 * passed, np.full(len(users), 0.15 / len(users)))
    assert sorted(found) == users and abs(sum(r.influence for r in found.values()) - 1) < 1e-12
    for u in users:
        assert abs(found[u].influence - exact[at[u]]) < 1e-11
        assert found[u].n_votes == sum(n for (_, author), n in votes.items() if author == u)


def test_influence_without_votes(spark):
    assert account_influence(repost_votes(_statuses(spark, [(1, 1, None, "tea", 0), (2, 1, 1, "tea", 0)]))).count() == 0


def test_cascades_of_chains_trees_and_loops(spark):
    chain = [(k, 1, k - 1 if k else None, "x", 0) for k in range(40)]
    tree = [(100, 1, 999, "x", 0), (101, 1, 100, "x", 0), (102, 1, 100, "x", 0), (103, 1, 999, "x", 0)]
    loops = [(200, 1, 200, "x", 0), (201, 1, 202, "x", 0), (202, 1, 203, "x", 0), (203, 1, 201, "x", 0), (204, 1, 203, "x", 0)]
    refetched = [(5, 1, 4, "x", 3), (300, 1, 200, "x", 0), (300, 1, 101, "x", 1)]
    found = {r.tweet_id: tuple(r)[1:] for r in repost_cascades(_statuses(spark, chain + tree + loops + refetched)).collect()}
    expected = {k: (0, k, 39) for k in range(1, 40)} | {100: (999, 1, 5), 101: (999, 2, 5), 102: (999, 2, 5), 103: (999, 1, 5), 300: (999, 3, 5)}
    assert found == expected | dict.fromkeys(range(200, 205), (None, None, None))
    assert repost_cascades(_statuses(spark, chain[:1])).count() == 0


def test_reconciled_ingest(spark):
    rows = [(1, 1, None, "Tea", 0), (1, 1, None, "Tea", 0), (1, 1, None, "none", 30), (2, 1, 1, "tea", 0), (3, 1, None, None, 0), (4, 1, None, "COFFEE", 0)]
    statuses, keywords = _statuses(spark, rows), ["tea", "coffee"]
    posts = ingest_posts(statuses, keywords)
    first, second = NOW.date(), NOW.date() + dt.timedelta(days=1)
    found = {tuple(r) for r in reconcile_ingest(statuses, posts, keywords).collect()}
    assert found == {
        (first, "copy", 1), (first, "superseded", 1), (second, "no_keyword", 1), (first, "repost", 1), (first, "no_text", 1), (first, "posted", 1)
    }
    with pytest.raises(UnaccountedRows, match="posts table has 0"):
        reconcile_ingest(statuses, posts.limit(0), keywords)
    assert reconcile_ingest(statuses.limit(0), posts.limit(0), keywords).count() == 0


def test_trending_words_equal_a_plain_count(spark):
    """Days 3 to 5 and 20 to 29 have no posts, so some weeks before are short or empty."""
    rng = random.Random(4)
    days = [d for d in range(45) if d not in (3, 4, 5) and not 20 <= d < 30]
    posts = [(rng.choice(["tea", "coffee"]), rng.choice(days), rng.choices("abcdefgh", weights=range(1, 9), k=rng.randint(0, 5))) for _ in range(300)]
    rows = [(k, NOW.date() + dt.timedelta(days=d), t) for k, d, t in posts] + [("tea", None, ["a"])]
    table = spark.createDataFrame(rows, "keyword string, created_day date, tokens array<string>")
    found = defaultdict(dict)
    for r in trending_words(table, 3).collect():
        found[r.keyword, (r.created_day - NOW.date()).days][r.token] = (r.n_posts, r.rise, r.rank)
    for keyword in ("tea", "coffee"):
        for day in days:
            today = [set(t) for k, d, t in posts if k == keyword and d == day]
            week = [set(t) for k, d, t in posts if k == keyword and day - 7 <= d < day]
            expected = {}
            if today and week:
                share = lambda token, some: sum(token in t for t in some) / len(some)
                rises = {w: round(share(w, today) - share(w, week), 6) for w in set().union(*today)}
                ranks = {w: 1 + sum(x > rise for x in rises.values()) for w, rise in rises.items()}
                expected = {w: (sum(w in t for t in today), rises[w], ranks[w]) for w in rises if rises[w] > 0 and ranks[w] <= 3}
            assert found.get((keyword, day), {}) == pytest.approx(expected) if not expected else found[keyword, day].keys() == expected.keys()
            for w, (n, rise, rank) in expected.items():
                assert found[keyword, day][w] == (n, pytest.approx(rise, abs=1.1e-6), rank)
