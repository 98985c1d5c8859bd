"""Clickstream and behaviour jobs against reference SQL at sf0.01."""

import pytest

from eventide.plans import behavior as B
from eventide.plans import behavior_sql as BS
from eventide.plans import clickstream as C
from eventide.plans import clickstream_sql as CS
from tests.compare import assert_same

CASES = [
    ("hot_products_job", C.hot_products_job, CS.HOT_PRODUCTS),
    ("hot_products", C.hot_products, CS.HOT_PRODUCTS),
    ("sliding_count", C.sliding_count, CS.SLIDING_COUNTS),
    ("rank_by_count", C.rank_by_count, CS.RANK_BY_COUNT),
    ("rank_by_id", C.rank_by_id, CS.RANK_BY_ID),
    ("label_window_rows", C.label_window_rows, CS.LABEL_WINDOW_ROWS),
    ("parse_action_log", C.parse_action_log_job, CS.PARSED_ACTIONS),
    ("user_history", B.user_history, BS.USER_HISTORY),
    ("product_history", B.product_history, BS.PRODUCT_HISTORY),
    ("user_portrait", B.user_portrait, BS.USER_PORTRAIT),
    ("product_portrait", B.product_portrait, BS.PRODUCT_PORTRAIT),
    ("portrait_norm", B.portrait_norm, BS.PORTRAIT_NORM),
    ("interest_weights", B.interest_weights, BS.INTEREST_WEIGHTS),
    ("interest_scores", B.interest_scores, BS.INTEREST_SCORES),
    ("shopper_sessions", B.shopper_sessions, BS.SHOPPER_SESSIONS),
    ("recommend_products", B.recommend_products, BS.RECOMMEND_PRODUCTS),
    ("window_reduce", B.window_reduce, BS.WINDOW_REDUCE),
    ("running_fold", B.running_fold, BS.RUNNING_FOLD),
    ("running_reduce", B.running_reduce, BS.RUNNING_REDUCE),
    ("to_retract_stream", B.to_retract_stream, BS.TO_RETRACT_STREAM),
    ("late_events", B.late_events, BS.LATE_EVENTS),
    ("hot_products_on_time", B.hot_products_on_time, BS.HOT_PRODUCTS_STREAM),
    ("union_streams_sql", B.union_streams_sql, BS.UNION_STREAMS_SQL),
    ("action_log_to_cells", B.action_log_to_cells, BS.ACTION_LOG_TO_CELLS),
    ("product_action_funnel", B.product_action_funnel, BS.PRODUCT_ACTION_FUNNEL),
    ("shopper_top_interests", B.shopper_top_interests, BS.SHOPPER_TOP_INTERESTS),
    ("quarantine_summary", B.quarantine_summary, BS.QUARANTINE_SUMMARY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert assert_same(job(spark, sf_dir), duck, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    """Nulls, repeated rows and repeated keys give the same answer as SQL."""
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_hot_products_approx_within_error_bounds(spark, sf_dir):
    """Reported counts are within 1% of the window total of the exact count, and
    every product clearly above the fifth-largest count is reported."""
    from collections import defaultdict

    exact = defaultdict(dict)
    for r in C.sliding_count(spark, sf_dir).collect():
        exact[r["window_end"]][r["product_id"]] = r["action_times"]
    approx = defaultdict(dict)
    for r in C.hot_products_approx(spark, sf_dir).collect():
        approx[r["window_end"]][r["product_id"]] = r["approx_times"]
    assert set(approx) == set(exact)
    for end, counts in exact.items():
        total = sum(counts.values())
        got = approx[end]
        assert len(got) == min(5, len(counts))
        for product, estimate in got.items():
            assert abs(estimate - counts.get(product, 0)) <= 0.01 * total
        fifth = sorted(counts.values(), reverse=True)[:5][-1]
        must = {p for p, c in counts.items() if c > fifth + 0.02 * total}
        assert must <= set(got)
