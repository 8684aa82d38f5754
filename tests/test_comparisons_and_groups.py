"""Overlaps, shifts, comparisons, mood drivers and coordinated accounts against plain versions, on made-up rows where they need planted cases."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from postlens import jobs
from postlens.operators.audiences import EXACT_AUDIENCE_OVERLAP_SQL
from postlens.operators.comparison import COMPARE_KEYWORDS_SQL, compare_keywords
from postlens.operators import coordination
from postlens.operators.coordination import coordinated_accounts
from postlens.operators.shifts import engagement_shifts, level_cuts
from postlens.testing.compare import compare, duckdb_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_overlaps_lie_within_their_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {r[:2]: r[2:] for r in duckdb_rows(folder, EXACT_AUDIENCE_OVERLAP_SQL)[1]}
    found = {(r.term_a, r.term_b): r.n_accounts_est for r in jobs.audience_overlap(spark, folder).collect()}
    assert found.keys() == exact.keys()
    off = [abs(found[pair] - n) / larger for pair, (larger, n) in exact.items()]
    assert max(off) <= 0.06 and sum(x <= 0.03 for x in off) >= 0.95 * len(off)


def _all_cuts(values):
    """Every way to cut a short series, tried in turn."""
    n = len(values)
    penalty = np.mean(np.diff(values) ** 2) * math.log(n) if n > 1 else 0
    best = None
    for size in range(n):
        for cuts in itertools.combinations(range(1, n), size):
            cost = sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + penalty * size
            if best is None or cost < best[0] - 1e-9:
                best = (cost, list(cuts))
    return best[1]


def test_cuts_equal_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(150):
        n = rng.integers(1, 11)
        values = np.repeat(rng.normal(scale=3, size=n), rng.integers(1, 5, size=n))[:n] + rng.choice([0, 0.3]) * rng.normal(size=n)
        assert level_cuts(values) == _all_cuts(values)
    assert level_cuts(np.ones(50)) == [] and level_cuts(np.repeat([1.0, 5.0], 20)) == [20]


def test_planted_shift_is_found_to_the_day(spark):
    day = lambda k: dt.date(2025, 3, 1) + dt.timedelta(days=k)
    rng = random.Random(1)
    rows = [(1, "tea", day(k), int((100 if k < 30 else 900) * rng.uniform(0.8, 1.2))) for k in range(60)]
    rows += [(1, "steady", day(k), 50) for k in range(60)] + [(2, "tea", day(0), 7), (1, "tea", None, 10**6), (1, "tea", day(70), None)]
    table = spark.createDataFrame(rows, "campaign_id long, keyword string, created_day date, engagement_sum long")
    (shift,) = engagement_shifts(table).collect()
    assert (shift.campaign_id, shift.keyword, shift.shift_day) == (1, "tea", day(30))
    assert shift.level_before == pytest.approx(np.mean([r[3] for r in rows[:30]])) and shift.level_after > 700


def test_comparison_by_ranks(spark, odd_dir):
    found = jobs.compare_keywords(spark, odd_dir)
    assert compare(found.where("measure <> 'sentiment_score'"), odd_dir, COMPARE_KEYWORDS_SQL) == []
    assert found.count() == 3
    posts = spark.createDataFrame([("a", 1), ("a", 5), ("b", 1), ("b", None), ("c", 9)], "keyword string, x int")
    row = compare_keywords(posts, "a", "b", ["x"]).first()
    assert (row.n_first, row.n_second, row.first_higher) == (2, 1, 0.75) and row.z == pytest.approx(0.25 / math.sqrt((4 - 6 / 6) / 24))
    alone = compare_keywords(posts, "a", "d", ["x"]).first()
    assert (alone.n_first, alone.n_second, alone.first_higher, alone.z) == (2, 0, None, None)
    assert compare_keywords(posts.where("x = 1"), "a", "b", ["x"]).first()[3:] == (0.5, None)


def test_contributions_add_up_to_the_change_of_mood(spark, odd_dir):
    moves = defaultdict(float)
    for r in jobs.sentiment_drivers(spark, odd_dir).collect():
        moves[r.keyword, r.created_day] += r.contribution
    scores = defaultdict(list)
    for r in jobs._moods(spark, odd_dir).where("created_day is not null and sentiment_score is not null").collect():
        scores[r.keyword, r.created_day].append(r.sentiment_score)
    compared = 0
    for (keyword, day), today in scores.items():
        week = [s for k in range(1, 8) for s in scores.get((keyword, day - dt.timedelta(days=k)), [])]
        if week:
            compared += 1
            assert moves[keyword, day] == pytest.approx(np.mean(today) - np.mean(week), abs=1e-9)
        else:
            assert (keyword, day) not in moves
    assert compared > 10


def _plain_groups(posts):
    match = lambda p, q: p[0] != q[0] and abs(p[1] - q[1]) <= 3600 and 5 * len(p[2] & q[2]) >= 4 * len(p[2] | q[2])
    matched, links = defaultdict(int), defaultdict(set)
    for p in posts:
        others = [q for q in posts if match(p, q)]
        if others:
            matched[p[0]] += 1
            links[p[0]] |= {q[0] for q in others}
    group = {}
    for u in sorted(links):
        if u not in group:
            todo = [u]
            while todo:
                v = todo.pop()
                if v not in group:
                    group[v] = u
                    todo += links[v]
    sizes = list(group.values())
    return {(u, g, sizes.count(g), matched[u]) for u, g in group.items()}


@pytest.mark.parametrize("seed", range(3))
def test_coordinated_accounts_equal_comparing_all_pairs(spark, seed):
    """Few texts with variants, posted by few accounts over a day, so that all kinds of neighbours occur."""
    rng = random.Random(seed)
    texts = [frozenset(rng.sample([f"w{i}" for i in range(40)], rng.choice([5, 9, 10, 12]))) for _ in range(6)]
    posts = []
    for _ in range(160):
        words = set(rng.choice(texts))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            words.discard(rng.choice(sorted(words))) if rng.random() < 0.5 else words.add(f"x{rng.randrange(4)}")
        posts.append((rng.randrange(60), rng.randrange(86_400), frozenset(words)))
    rows = [(u, t, sorted(w)) for u, t, w in posts]
    table = spark.createDataFrame(rows, "user_id long, at long, words array<string>")
    assert {tuple(r) for r in coordinated_accounts(table).collect()} == _plain_groups(posts)


def test_coordinated_accounts_with_long_posts(spark):
    """Made-up posts of 18 to 95 words, each with copies that drop, add or change up to a fifth of them."""
    rng = random.Random(4)
    posts = []
    for size in range(18, 96):
        words = rng.sample(range(400), size)
        for _ in range(4):
            cut, more = rng.randint(0, size // 6), rng.randint(0, size // 8)
            posts.append((rng.randrange(10**6), size * 9000 + rng.randrange(5000), frozenset(f"w{w}" for w in words[cut:] + rng.sample(range(400, 800), more))))
    table = spark.createDataFrame([(u, t, sorted(w)) for u, t, w in posts], "user_id long, at long, words array<string>")
    expected = _plain_groups(posts)
    assert len(expected) > 100 and {tuple(r) for r in coordinated_accounts(table).collect()} == expected


def test_few_posts_of_a_busy_hour_are_compared(spark, monkeypatch):
    """Any two of these made-up posts of an hour have words in common, but only one is a copy of another."""
    rng, tables = random.Random(3), {}
    posts = [(u, u, sorted(rng.sample([f"w{i}" for i in range(80)], 12))) for u in range(1500)]
    posts.append((2000, 5, posts[7][2][1:]))
    staged = coordination.staged
    monkeypatch.setattr(coordination, "staged", lambda df, name: tables.setdefault(name, staged(df, name)))
    found = coordinated_accounts(spark.createDataFrame(posts, "user_id long, at long, words array<string>"))
    assert {tuple(r) for r in found.collect()} == {(7, 7, 2, 1), (2000, 7, 2, 1)}
    assert max(t.count() for t in tables.values()) < 30 * len(posts)
    assert tables["word-pairs"].count() < len(posts)


def test_no_coordination(spark):
    table = spark.createDataFrame([(1, 5, list("abcde")), (1, 6, list("abcde")), (2, 9000, list("abcde"))], "user_id long, at long, words array<string>")
    assert coordinated_accounts(table).count() == 0 and coordinated_accounts(table.limit(0)).count() == 0
