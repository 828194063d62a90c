"""Each query against its reference SQL in DuckDB, over the sf0.01 tables."""

import pytest

from clickguard.plans import attention, bans, streams, visits, words
from tests.compare import assert_same, duck
from tests.conftest import data_folder

CASES = [
    (visits.parse_visits, visits.PARSE_VISITS_SQL),
    (visits.visit_line_quarantine, visits.VISIT_LINE_QUARANTINE_SQL),
    (visits.visit_line_health, visits.VISIT_LINE_HEALTH_SQL),
    (visits.blacklist_flag, visits.BLACKLIST_FLAG_SQL),
    (visits.blacklist_exclude_file, visits.BLACKLIST_EXCLUDE_FILE_SQL),
    (visits.blacklist_exclude_table, visits.BLACKLIST_EXCLUDE_TABLE_SQL),
    (visits.blocked_visits, visits.BLOCKED_VISITS_SQL),
    (visits.blacklist_hits, visits.BLACKLIST_HITS_SQL),
    (visits.namesake_blocks, visits.NAMESAKE_BLOCKS_SQL),
    (visits.visit_counts, visits.VISIT_COUNTS_SQL),
    (visits.offenders, visits.OFFENDERS_SQL),
    (visits.offenders_per_minute, visits.OFFENDERS_PER_MINUTE_SQL),
    (visits.offenders_by_file_list, visits.OFFENDERS_BY_FILE_LIST_SQL),
    (visits.missed_bursts, visits.MISSED_BURSTS_SQL),
    (visits.ban_review, visits.BAN_REVIEW_SQL),
    (visits.blacklist_near_misses, visits.BLACKLIST_NEAR_MISSES_SQL),
    (bans.blacklist_import_job, bans.BLACKLIST_IMPORT_JOB_SQL),
    (bans.ban_writer_job, bans.BAN_WRITER_JOB_SQL),
    (bans.ban_feedback_daily, bans.BAN_FEEDBACK_DAILY_SQL),
    (words.tokenize_words, words.TOKENIZE_WORDS_SQL),
    (words.running_word_counts, words.RUNNING_WORD_COUNTS_SQL),
    (words.windowed_word_counts, words.WINDOWED_WORD_COUNTS_SQL),
    (attention.attention_leaderboard, attention.ATTENTION_LEADERBOARD_SQL),
    (attention.parse_product_events, attention.PARSE_PRODUCT_EVENTS_SQL),
    (attention.product_message_quarantine, attention.PRODUCT_MESSAGE_QUARANTINE_SQL),
    (attention.product_record_health, attention.PRODUCT_RECORD_HEALTH_SQL),
    (attention.attention_score, attention.ATTENTION_SCORE_SQL),
    (attention.attention_history, attention.ATTENTION_HISTORY_SQL),
    (attention.attention_totals, attention.ATTENTION_TOTALS_SQL),
    (attention.attention_tumbling, attention.ATTENTION_TUMBLING_SQL),
    (attention.attention_sliding, attention.ATTENTION_SLIDING_SQL),
    (attention.attention_curve_messages, attention.ATTENTION_CURVE_MESSAGES_SQL),
    (attention.attention_state_messages, attention.ATTENTION_STATE_MESSAGES_SQL),
    (streams.word_count_job, streams.WORD_COUNT_JOB_SQL),
    (streams.running_word_count_stream, streams.RUNNING_WORD_COUNT_STREAM_SQL),
    (streams.visit_filter_file_job, streams.VISIT_FILTER_FILE_JOB_SQL),
    (streams.visit_filter_table_stream, streams.VISIT_FILTER_TABLE_STREAM_SQL),
    (streams.returning_visitors_stream, streams.RETURNING_VISITORS_STREAM_SQL),
    (streams.visit_counts_complete_stream, streams.VISIT_COUNTS_COMPLETE_STREAM_SQL),
    (streams.attention_tumbling_stream, streams.ATTENTION_TUMBLING_STREAM_SQL),
    (streams.attention_curve_stream, streams.ATTENTION_CURVE_STREAM_SQL),
    (streams.attention_ring_stream, streams.ATTENTION_RING_STREAM_SQL),
    (streams.attention_publish_job, streams.ATTENTION_PUBLISH_JOB_SQL),
    (streams.burst_alert_job, streams.BURST_ALERT_JOB_SQL),
    (streams.late_visit_job, streams.LATE_VISIT_JOB_SQL),
    (streams.tracked_products, streams.TRACKED_PRODUCTS_SQL),
    (streams.product_archive_job, streams.PRODUCT_ARCHIVE_JOB_SQL),
    (streams.product_relay_job, streams.PRODUCT_RELAY_JOB_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, query, sql):
    folder = data_folder("0.01")
    assert_same(query(spark, folder).toPandas(), duck(folder, sql))


BATCH_CASES = [(q, sql) for q, sql in CASES if q.__module__ != streams.__name__]


@pytest.mark.parametrize("query, sql", BATCH_CASES, ids=[q.__name__ for q, _ in BATCH_CASES])
def test_query_handles_nulls_and_repeats(spark, query, sql):
    folder = data_folder("0.001").replace("sf0.001", "odd")
    assert_same(query(spark, folder).toPandas(), duck(folder, sql))
