"""Each job against its reference SQL run by DuckDB over the same tables, on small and odd data."""

import pytest

from postlens import jobs
from postlens.operators import accounts, campaigns, cascades, engagement, influence, ingest, quality, ratings
from postlens.operators import reconcile, revisions, sentiment, summary, trends
from postlens.testing.compare import compare

CASES = {
    "flatten_statuses": (jobs.flatten_statuses, ingest.FLATTEN_STATUSES_SQL),
    "conform_posts": (jobs.conform_posts, ingest.CONFORM_POSTS_SQL),
    "resolve_text": (jobs.resolve_text, ingest.RESOLVE_TEXT_SQL),
    "search_keywords": (jobs.search_keywords, ingest.SEARCH_KEYWORDS_SQL),
    "exclude_retweets": (jobs.exclude_retweets, ingest.EXCLUDE_RETWEETS_SQL),
    "tag_keyword": (jobs.tag_keyword, ingest.TAG_KEYWORD_SQL),
    "clean_text": (jobs.clean_text, ingest.CLEAN_TEXT_SQL),
    "created_day": (jobs.created_day, ingest.CREATED_DAY_SQL),
    "hashtag_count": (jobs.hashtag_count, ingest.HASHTAG_COUNT_SQL),
    "latest_statuses": (jobs.latest_statuses, ingest.LATEST_STATUSES_SQL),
    "ingest_posts": (jobs.ingest_posts, ingest.INGEST_POSTS_SQL),
    "text_length": (jobs.text_length, summary.TEXT_LENGTH_SQL),
    "table_shape": (jobs.table_shape, summary.TABLE_SHAPE_SQL),
    "most_favorited": (jobs.most_favorited, summary.MOST_FAVORITED_SQL),
    "most_followed": (jobs.most_followed, summary.MOST_FOLLOWED_SQL),
    "length_stats": (jobs.length_stats, summary.LENGTH_STATS_SQL),
    "word_count_stats": (jobs.word_count_stats, summary.WORD_COUNT_STATS_SQL),
    "engagement_count": (jobs.engagement_count, engagement.ENGAGEMENT_COUNT_SQL),
    "engagement_rate": (jobs.engagement_rate, engagement.ENGAGEMENT_RATE_SQL),
    "filter_keyword": (jobs.filter_keyword, engagement.FILTER_KEYWORD_SQL),
    "daily_engagement_by_keyword": (jobs.daily_engagement_by_keyword, engagement.DAILY_ENGAGEMENT_BY_KEYWORD_SQL),
    "daily_engagement": (jobs.daily_engagement, engagement.DAILY_ENGAGEMENT_SQL),
    "running_engagement_rate": (jobs.running_engagement_rate, engagement.RUNNING_ENGAGEMENT_RATE_SQL),
    "engagement_series": (jobs.engagement_series, engagement.ENGAGEMENT_SERIES_SQL),
    "top_accounts_by_engagement": (jobs.top_accounts_by_engagement, engagement.TOP_ACCOUNTS_BY_ENGAGEMENT_SQL),
    "top_posts_per_day": (jobs.top_posts_per_day, engagement.TOP_POSTS_PER_DAY_SQL),
    "hourly_engagement_profile": (jobs.hourly_engagement_profile, engagement.HOURLY_ENGAGEMENT_PROFILE_SQL),
    "tag_campaign_posts": (jobs.tag_campaign_posts, campaigns.TAG_CAMPAIGN_POSTS_SQL),
    "campaign_daily_engagement": (jobs.campaign_daily_engagement, campaigns.CAMPAIGN_DAILY_ENGAGEMENT_SQL),
    "keyword_overlap": (jobs.keyword_overlap, campaigns.KEYWORD_OVERLAP_SQL),
    "hashtag_frequency": (jobs.hashtag_frequency, campaigns.HASHTAG_FREQUENCY_SQL),
    "token_frequency_by_keyword": (jobs.token_frequency_by_keyword, sentiment.TOKEN_FREQUENCY_BY_KEYWORD_SQL),
    "resolve_rating_labels": (jobs.resolve_rating_labels, ratings.RESOLVE_RATING_LABELS_SQL),
    "rater_consistency": (jobs.rater_consistency, ratings.RATER_CONSISTENCY_SQL),
    "account_engagement_summary": (jobs.account_engagement_summary, accounts.ACCOUNT_ENGAGEMENT_SUMMARY_SQL),
    "follower_change": (jobs.follower_change, accounts.FOLLOWER_CHANGE_SQL),
    "screen_name_history": (jobs.screen_name_history, accounts.SCREEN_NAME_HISTORY_SQL),
    "posting_activity_daily": (jobs.posting_activity_daily, accounts.POSTING_ACTIVITY_DAILY_SQL),
    "repost_amplification": (jobs.repost_amplification, accounts.REPOST_AMPLIFICATION_SQL),
    "quarantine_bad_statuses": (jobs.quarantine_bad_statuses, quality.QUARANTINE_BAD_STATUSES_SQL),
    "dedupe_statuses": (jobs.dedupe_statuses, quality.DEDUPE_STATUSES_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "duplicate_text_groups": (jobs.duplicate_text_groups, quality.DUPLICATE_TEXT_GROUPS_SQL),
    "backfill_posts_by_day": (jobs.backfill_posts_by_day, engagement.BACKFILL_POSTS_SQL),
    "stream_hourly_keyword_counts": (jobs.stream_hourly_keyword_counts, engagement.HOURLY_KEYWORD_COUNTS_SQL),
    "rank_account_influence": (jobs.rank_account_influence, influence.RANK_ACCOUNT_INFLUENCE_SQL),
    "trending_words_daily": (jobs.trending_words_daily, trends.TRENDING_WORDS_DAILY_SQL),
    "suggest_keywords": (jobs.suggest_keywords, campaigns.SUGGEST_KEYWORDS_SQL),
    "daily_engagement_revisions": (jobs.daily_engagement_revisions, revisions.DAILY_ENGAGEMENT_REVISIONS_SQL),
    "reconcile_ingest": (jobs.reconcile_ingest, reconcile.RECONCILE_INGEST_SQL),
    "repost_cascades": (jobs.repost_cascades, cascades.REPOST_CASCADES_SQL),
    "campaign_top_posts": (jobs.campaign_top_posts, campaigns.CAMPAIGN_TOP_POSTS_SQL),
    "keyword_share_of_voice": (jobs.keyword_share_of_voice, engagement.KEYWORD_SHARE_OF_VOICE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, odd_dir), odd_dir, sql) == []


@pytest.mark.parametrize("name", ["ingest_posts", "running_engagement_rate", "engagement_series", "tag_campaign_posts"])
def test_matches_reference_sql_on_small_scale(spark, small_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, small_dir), small_dir, sql) == []
