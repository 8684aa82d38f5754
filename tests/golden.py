"""Nine hand-made statuses, a tiny lexicon, and results derived by hand from the rules.

All rows are made up for the tests. Keywords are 'tea' then 'coffee'.
"""

import json
import os

STATUSES = [
    {"id": 1, "created_at": "Fri Mar 01 08:00:00 +0000 2024", "full_text": "I LOVE tea! #morning https://t.co/a1",
     "user": {"id": 11, "screen_name": "ann", "followers_count": 10}, "retweet_count": 1, "favorite_count": 3,
     "entities": {"hashtags": [{"text": "morning"}]}, "fetched_at": "2024-03-03T00:00:00Z"},
    {"id": 2, "created_at": "2024-03-01T09:00:00Z", "full_text": "Coffee is not good",
     "user": {"id": 12, "screen_name": "bob", "followers_count": 1000}, "retweet_count": 9, "favorite_count": 40,
     "entities": {"hashtags": []}, "fetched_at": "2024-03-03T00:00:00Z"},
    {"id": 3, "created_at": "2024-03-01T09:00:00Z", "full_text": "coffee or tea? bad - bad",
     "user": {"id": 13, "screen_name": "cy", "followers_count": 2}, "retweet_count": 2, "favorite_count": 3,
     "entities": {"hashtags": []}, "fetched_at": "2024-03-03T00:00:00Z"},
    {"id": 4, "created_at": "2024-03-01T23:59:59Z", "full_text": "Steam\nengines",
     "user": {"id": 14, "screen_name": "dee", "followers_count": 0}, "retweet_count": 1, "favorite_count": 1,
     "entities": {"hashtags": []}, "fetched_at": "2024-03-03T00:00:00Z"},
    {"id": 5, "created_at": "2024-03-02T00:00:00Z", "full_text": "Hated this...",
     "extended_tweet": {"full_text": "Hated this coffee, loved the cup #a #b"},
     "user": {"id": 12, "screen_name": "bob", "followers_count": 1000}, "retweet_count": 0, "favorite_count": 40,
     "entities": {"hashtags": [{"text": "a"}, {"text": "b"}]}, "fetched_at": "2024-03-03T00:00:00Z"},
    {"id": 6, "created_at": "2024-03-02T10:00:00Z", "full_text": "@ann happy café tea 😀",
     "user": {"id": 15, "screen_name": "eve", "followers_count": 4}, "retweet_count": 0, "favorite_count": 7,
     "entities": {"hashtags": []}, "fetched_at": "2024-03-03T00:00:00Z"},
    {"id": 7, "created_at": "2024-03-02T11:00:00Z", "full_text": "Just water",
     "user": {"id": 16, "screen_name": "fay", "followers_count": 5000}, "retweet_count": 5, "favorite_count": 99,
     "entities": {"hashtags": []}, "fetched_at": "2024-03-03T00:00:00Z"},
    {"id": 8, "created_at": "2024-03-02T12:00:00Z", "full_text": "RT @ann: I LOVE tea!", "retweeted_status": {"id": 1},
     "user": {"id": 17, "screen_name": "gus", "followers_count": 7}, "retweet_count": 1, "favorite_count": 0,
     "entities": {"hashtags": []}, "fetched_at": "2024-03-03T00:00:00Z"},
    {"id": 9, "created_at": "2024-03-02T13:00:00Z", "full_text": "This is it https://tea.example/x",
     "user": {"id": 18, "screen_name": "hal", "followers_count": 5}, "retweet_count": None, "favorite_count": 2,
     "entities": {"hashtags": []}, "fetched_at": "2024-03-03T00:00:00Z"},
]

LEXICON = [
    ("love", 3.0), ("happy", 3.0), ("best", 3.0), ("good", 2.0), ("haha", 2.0), ("ha", 1.0),
    ("bad", -2.0), ("fail", -2.0), ("hate", -3.0), ("die", -3.0),
]

KEYWORDS = ["tea", "coffee"]

# Expected per post: keyword, cleaned text, length, engagement count, rate, running mean, score.
EXPECTED = {
    1: ("tea", "i love tea morning", 36, 5, 1.0, 1.0, 0.6124),
    2: ("coffee", "coffee is not good", 18, 49, 0.0, 4 / 3, 0.4588),
    3: ("tea", "coffee or tea bad bad", 24, 5, 3.0, 4 / 3, -0.9176),
    4: ("tea", "steamengines", 13, 2, None, 4 / 3, 0.0),
    5: ("coffee", "hated this coffee loved the cup a b", 38, 42, 0.0, 0.0, 0.0),
    6: ("tea", "ann happy caf tea", 21, 7, 2.0, 1.0, 0.0),
    9: ("tea", "this is it", 32, None, None, 1.0, None),
}


def write_landing(folder: str) -> str:
    """Write the statuses as a JSON landing file and return the folder."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "statuses.json"), "w", encoding="utf-8") as f:
        for row in STATUSES:
            f.write(json.dumps(row, ensure_ascii=False) + "\n")
    return folder
