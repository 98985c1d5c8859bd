"""Topic-log, queue and cell-store jobs against reference SQL."""

import pytest

from eventide.plans import loads as L
from eventide.plans import queues as Q
from eventide.plans import stores as S
from eventide.plans import topics as T
from eventide.plans import topics_sql as TS
from tests.compare import assert_same

CASES = [
    ("alert_routing", T.alert_routing, TS.ALERT_ROUTING, ()),
    ("alert_relay_by_field", T.alert_relay_by_field, TS.ALERT_RELAY_BY_FIELD, ()),
    ("alert_incidents", T.alert_incidents, TS.ALERT_INCIDENTS, ()),
    ("metrics_resume_load", L.metrics_resume_load, TS.METRICS_RESUME_LOAD, ()),
    ("search_index_repair", L.search_index_repair, TS.SEARCH_INDEX_REPAIR, ()),
    ("running_word_count", T.running_word_count, TS.RUNNING_WORD_COUNT, ()),
    ("word_counts_hash_sync", T.word_counts_hash_sync, TS.WORD_COUNTS_HASH_SYNC, ()),
    ("lines_to_cells_by_time", T.lines_to_cells_by_time, TS.LINES_TO_CELLS_BY_TIME, ()),
    ("lines_to_cells_by_sequence", T.lines_to_cells_by_sequence, TS.LINES_TO_CELLS_BY_SEQUENCE, ()),
    ("lines_daily_text", T.lines_daily_text, TS.LINES_DAILY_TEXT, ()),
    ("lines_rolling_text", T.lines_rolling_text, TS.LINES_ROLLING_TEXT, ()),
    ("lines_topic_timestamped", T.lines_topic_timestamped, TS.LINES_TOPIC_TIMESTAMPED, ()),
    ("topic_once_relay", T.topic_once_relay, TS.TOPIC_ONCE_RELAY, ()),
    ("exactly_once_values_load", T.exactly_once_values_load, TS.EXACTLY_ONCE_VALUES_LOAD, ()),
    ("read_topic_with_metadata", T.read_topic_with_metadata, TS.READ_TOPIC_WITH_METADATA, ()),
    ("replay_from_timestamp", T.replay_from_timestamp, TS.REPLAY_FROM_TIMESTAMP, ()),
    ("read_topic_pattern", T.read_topic_pattern, TS.READ_TOPIC_PATTERN, ()),
    ("read_topic_from_position", T.read_topic_from_position, TS.READ_TOPIC_FROM_POSITION, ()),
    ("parse_passages", T.parse_passages, TS.PARSE_PASSAGES, ()),
    ("passages_daily_parquet", T.passages_daily_parquet, TS.PASSAGES_DAILY_PARQUET, ()),
    ("students_to_db_rows", T.students_to_db_rows, TS.STUDENTS_TO_DB_ROWS, ()),
    ("students_to_db_batches", T.students_to_db_batches, TS.STUDENTS_TO_DB_ROWS, ()),
    ("student_table_scan", T.student_table_scan, TS.STUDENT_TABLE_SCAN, ()),
    ("decode_metrics", T.decode_metrics, TS.DECODED_METRICS, ()),
    ("metric_alerts", T.metric_alerts, TS.METRIC_ALERTS, ()),
    ("metrics_topic_relay", T.metrics_topic_relay, TS.METRICS_TOPIC_RELAY, ("value",)),
    ("metrics_search_index", T.metrics_search_index, TS.METRICS_SEARCH_INDEX, ("body",)),
    ("metrics_queue_relay", T.metrics_queue_relay, TS.METRICS_QUEUE_RELAY, ("body",)),
    ("watermark_bounded_lag", T.watermark_bounded_lag, TS.WATERMARK_BOUNDED_LAG, ()),
    ("tumbling_sum", T.tumbling_sum, TS.TUMBLING_SUM, ()),
    ("sliding_sum", T.sliding_sum, TS.SLIDING_SUM, ()),
    ("count_window_tumbling", T.count_window_tumbling, TS.COUNT_WINDOW_TUMBLING, ()),
    ("count_window_sliding", T.count_window_sliding, TS.COUNT_WINDOW_SLIDING, ()),
    ("read_tagged_topic", Q.read_tagged_topic, TS.READ_TAGGED_TOPIC, ()),
    ("extract_province", Q.extract_province, TS.EXTRACT_PROVINCE, ()),
    ("province_tagged_relay", Q.province_tagged_relay, TS.PROVINCE_TAGGED_RELAY, ()),
    ("delay_messages", Q.delay_messages, TS.DELAY_MESSAGES, ()),
    ("queue_dedup_read", Q.queue_dedup_read, TS.QUEUE_DEDUP_READ, ()),
    ("replay_from_offsets", Q.replay_from_offsets, TS.REPLAY_FROM_OFFSETS, ()),
    ("incremental_read", Q.incremental_read, TS.INCREMENTAL_READ, ()),
    ("scan_cells_column", S.scan_cells_column, TS.SCAN_CELLS_COLUMN, ()),
    ("scan_cells_range", S.scan_cells_range, TS.SCAN_CELLS_RANGE, ()),
    ("filter_prefix", S.filter_prefix, TS.FILTER_PREFIX, ()),
    ("previous_day_key_export", S.previous_day_key_export, TS.PREVIOUS_DAY_KEY_EXPORT, ()),
    ("project_rename", S.project_rename, TS.PROJECT_RENAME, ()),
    ("revenue_by_customer", S.revenue_by_customer, TS.REVENUE_BY_CUSTOMER, ()),
]


def _result(job, spark, folder):
    df = job(spark, folder)
    return df.drop("insert_time") if "insert_time" in df.columns else df


@pytest.mark.parametrize("name,job,sql,js", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql, js):
    assert assert_same(_result(job, spark, sf_dir), duck, sql, js) > 0


@pytest.mark.parametrize("name,job,sql,js", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, name, job, sql, js):
    assert_same(_result(job, spark, odd_dir), duck_odd, sql, js)


def _text_files(root):
    import os
    for folder, _, names in os.walk(root):
        for name in names:
            if name.startswith("part-"):
                yield os.path.join(folder, name)


def test_text_writers_roll_files_by_record_count(spark, sf_dir, duck):
    import os
    rolling = T.lines_rolling_text(spark, sf_dir, max_records_per_file=50)
    assert_same(rolling, duck, TS.LINES_ROLLING_TEXT)
    root = rolling.inputFiles()[0].split("/lines/")[0].replace("file:", "") + "/lines"
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in _text_files(root)]
    assert sizes and max(sizes) <= 50 and len(sizes) > 1
    daily = T.lines_daily_text(spark, sf_dir, max_records_per_file=40)
    assert_same(daily, duck, TS.LINES_DAILY_TEXT)
    root = daily.inputFiles()[0].split("/dt=")[0].replace("file:", "")
    per_file = [sum(1 for _ in open(f, encoding="utf-8")) for f in _text_files(root)]
    assert per_file and max(per_file) <= 40
    assert all(os.path.basename(os.path.dirname(f)).startswith("dt=") for f in _text_files(root))
