"""Spark jobs against independent DuckDB statements of the same results (sf0.01)."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from conftest import sf_dir
from kestrel.plans import classify, clickstream, flights, lexicon
from kestrel.plans import clickstream_sql as csql
from kestrel.plans import flights_sql as fsql
from kestrel.plans import session_docs
from kestrel.plans import session_docs_sql as dsql
from kestrel.plans import small_tables_sql as ssql
from kestrel.streaming import live_log

TABLES = ["click_log", "flight_lines", "lexicon_lines", "flower_lines", "message_feed",
          "passenger_lines", "session_docs"]

CASES = {
    "parse_flight_lines": (flights.parse_flight_lines, fsql.PARSED_FLIGHTS_SQL),
    "holiday_distance": (flights.holiday_distance, fsql.HOLIDAY_DISTANCE_SQL),
    "flight_feature_table": (flights.flight_feature_table, fsql.FLIGHT_FEATURES_SQL),
    "flight_reject_report": (flights.flight_reject_report, fsql.FLIGHT_REJECT_REPORT_SQL),
    "feature_preview": (flights.feature_preview, fsql.FEATURE_PREVIEW_SQL),
    "scale_flight_features": (flights.scale_flight_features, fsql.SCALED_FLIGHT_FEATURES_SQL),
    "hour_rule_metrics": (flights.hour_rule_metrics, fsql.HOUR_RULE_METRICS_SQL),
    "majority_class_accuracy": (flights.majority_class_accuracy, fsql.MAJORITY_CLASS_ACCURACY_SQL),
    "delay_rate_by_hour": (flights.delay_rate_by_hour, fsql.DELAY_RATE_BY_HOUR_SQL),
    "delay_rate_by_holiday_distance": (flights.delay_rate_by_holiday_distance,
                                       fsql.DELAY_RATE_BY_HOLIDAY_DISTANCE_SQL),
    "delay_rate_by_origin": (flights.delay_rate_by_origin, fsql.DELAY_RATE_BY_ORIGIN_SQL),
    "parse_lexicon_lines": (lexicon.parse_lexicon_lines, ssql.PARSED_LEXICON_SQL),
    "sentiment_lexicon_buckets": (lexicon.sentiment_lexicon_buckets, ssql.LEXICON_BUCKETS_SQL),
    "lexicon_bucket_sizes": (lexicon.lexicon_bucket_sizes, ssql.LEXICON_BUCKET_SIZES_SQL),
    "lexicon_overlap_terms": (lexicon.lexicon_overlap_terms, ssql.LEXICON_OVERLAP_TERMS_SQL),
    "lexicon_score_conflicts": (lexicon.lexicon_score_conflicts, ssql.LEXICON_SCORE_CONFLICTS_SQL),
    "parse_flower_lines": (classify.parse_flower_lines, ssql.PARSED_FLOWERS_SQL),
    "species_label_dictionary": (classify.species_label_dictionary,
                                 ssql.SPECIES_LABEL_DICTIONARY_SQL),
    "species_feature_table": (classify.species_feature_table, ssql.SPECIES_FEATURE_TABLE_SQL),
    "species_feature_stats": (classify.species_feature_stats, ssql.SPECIES_FEATURE_STATS_SQL),
    "species_naive_bayes": (classify.species_naive_bayes, ssql.SPECIES_NAIVE_BAYES_SQL),
    "species_nb_predictions": (classify.species_nb_predictions, ssql.SPECIES_NB_PREDICTIONS_SQL),
    "live_log_window": (live_log.live_log_window, ssql.LIVE_LOG_WINDOW_SQL),
    "message_rate_per_window": (live_log.message_rate_per_window, ssql.MESSAGE_RATE_PER_WINDOW_SQL),
    "feed_lateness_report": (live_log.feed_lateness_report, ssql.FEED_LATENESS_REPORT_SQL),
    "feed_level_counts_hourly": (live_log.feed_level_counts_hourly,
                                 ssql.FEED_LEVEL_COUNTS_HOURLY_SQL),
    "click_line_duplicates": (clickstream.click_line_duplicates, ssql.CLICK_LINE_DUPLICATES_SQL),
    "parse_click_events": (clickstream.parse_click_events, csql.PARSED_CLICKS_SQL),
    "click_reject_report": (clickstream.click_reject_report, csql.CLICK_REJECT_REPORT_SQL),
    "click_type_counts": (clickstream.click_type_counts, csql.CLICK_TYPE_COUNTS_SQL),
    "late_click_report": (clickstream.late_click_report, csql.LATE_CLICK_REPORT_SQL),
    "playback_events": (clickstream.playback_events, csql.PLAYBACK_EVENTS_SQL),
    "resume_positions": (clickstream.resume_positions, csql.RESUME_POSITIONS_SQL),
    "clickstream_summary": (clickstream.clickstream_summary, csql.CLICKSTREAM_SUMMARY_SQL),
    "field_name_drift_report": (clickstream.field_name_drift_report,
                                csql.FIELD_NAME_DRIFT_REPORT_SQL),
    "segment_counts": (clickstream.segment_counts, csql.SEGMENT_COUNTS_SQL),
    "item_consumption_counts": (clickstream.item_consumption_counts,
                                csql.ITEM_CONSUMPTION_COUNTS_SQL),
    "top_consumed_items": (clickstream.top_consumed_items, csql.TOP_CONSUMED_ITEMS_SQL),
    "kid_session_share": (clickstream.kid_session_share, csql.KID_SESSION_SHARE_SQL),
    "recommendation_hit_rate": (clickstream.recommendation_hit_rate,
                                csql.RECOMMENDATION_HIT_RATE_SQL),
    "session_doc_reject_report": (session_docs.session_doc_reject_report,
                                  dsql.SESSION_DOC_REJECT_REPORT_SQL),
    "summarize_session_docs": (session_docs.summarize_session_docs,
                               dsql.SUMMARIZE_SESSION_DOCS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck():
    return _duck(sf_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, duck, name):
    job, sql = CASES[name]
    got = job(spark, sf_dir("sf0.01"))
    want = duck.execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(want)


# The odd folder holds the same tables with nulls, repeated rows and repeated keys.
ODD_CASES = ["parse_click_events", "click_reject_report", "parse_flight_lines",
             "flight_feature_table", "parse_lexicon_lines", "parse_flower_lines",
             "feed_lateness_report", "click_line_duplicates", "clickstream_summary",
             "segment_counts", "session_doc_reject_report", "summarize_session_docs",
             "field_name_drift_report", "sentiment_lexicon_buckets", "species_feature_table",
             "flight_reject_report", "item_consumption_counts", "recommendation_hit_rate",
             "kid_session_share"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows_match_sql_statement(spark, name):
    job, sql = CASES[name]
    folder = sf_dir("odd")
    got = job(spark, folder)
    want = _duck(folder).execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(want)
