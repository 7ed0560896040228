import pytest

from tests.compare import assert_same
from tidepool.plans import archive as ar
from tidepool.plans import cdc
from tidepool.plans import consumer as co

CASES = [
    (cdc.cdc_dedup_records, cdc.DEDUP_RECORDS_SQL),
    (cdc.cdc_duplicate_deliveries, cdc.DUPLICATE_DELIVERIES_SQL),
    (cdc.cdc_late_records, cdc.LATE_RECORDS_SQL),
    (cdc.cdc_compacted_topic_view, cdc.COMPACTED_VIEW_SQL),
    (cdc.cdc_running_count_by_key, cdc.RUNNING_COUNT_BY_KEY_SQL),
    (cdc.cdc_top_keys_by_hour, cdc.TOP_KEYS_BY_HOUR_SQL),
    (cdc.cdc_key_sessions, cdc.KEY_SESSIONS_SQL),
    (co.consumer_latest_commits, co.LATEST_COMMITS_SQL),
    (co.cdc_resume_offsets, co.RESUME_OFFSETS_SQL),
    (co.consumer_commit_anomalies, co.COMMIT_ANOMALIES_SQL),
    (co.consumer_lag_by_hour, co.LAG_BY_HOUR_SQL),
    (ar.archive_bucket_inventory, ar.BUCKET_INVENTORY_SQL),
    (ar.archive_roll_policy_audit, ar.ROLL_POLICY_AUDIT_SQL),
    (ar.archive_stale_parts, ar.STALE_PARTS_SQL),
    (ar.archive_compaction_plan, ar.COMPACTION_PLAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)
