"""Each query with a DuckDB statement matches it over the raw feed tables."""

import pytest

from cardledger.plans import marts, reports, silver, staging
from tests.helpers import bag, duck, spark_rows_utc

CASES = [
    ("stage_members", staging.run_stage_members, staging.STAGE_MEMBERS_SQL),
    ("stage_transactions", staging.run_stage_transactions, staging.STAGE_TRANSACTIONS_SQL),
    ("stage_summaries", staging.run_stage_summaries, staging.STAGE_SUMMARIES_SQL),
    ("current_transactions", silver.current_transactions, silver.MERGE_TRANSACTIONS_SQL),
    ("current_summaries", silver.current_summaries, silver.MERGE_SUMMARIES_SQL),
    ("full_refresh_transactions", silver.run_full_refresh_transactions, silver.FULL_REFRESH_TRANSACTIONS_SQL),
    ("model_summaries", silver.model_summaries, silver.INCREMENTAL_SUMMARIES_SQL),
    ("monthly_sales_summary", marts.run_monthly_sales_summary, marts.MONTHLY_SALES_SUMMARY_SQL),
    ("monthly_active_members", marts.run_monthly_active_members, marts.MONTHLY_ACTIVE_MEMBERS_SQL),
    ("member_purchase_summary", marts.run_member_purchase_summary, marts.MEMBER_PURCHASE_SUMMARY_SQL),
    ("mart_preview", marts.run_mart_preview, marts.MART_PREVIEW_SQL),
    ("card_monthly_spend", reports.run_card_monthly_spend, reports.CARD_MONTHLY_SPEND_SQL),
    ("monthly_sales_by_store", reports.run_monthly_sales_by_store, reports.MONTHLY_SALES_BY_STORE_SQL),
    ("monthly_sales_by_department", reports.run_monthly_sales_by_department,
     reports.MONTHLY_SALES_BY_DEPARTMENT_SQL),
    ("daily_sales_tokyo", reports.run_daily_sales_tokyo, reports.DAILY_SALES_TOKYO_SQL),
    ("receipt_totals", reports.run_receipt_totals, reports.RECEIPT_TOTALS_SQL),
    ("cardless_sales_share", reports.run_cardless_sales_share, reports.CARDLESS_SALES_SHARE_SQL),
    ("summary_month_shift_report", reports.run_summary_month_shift_report, reports.SUMMARY_MONTH_SHIFT_REPORT_SQL),
    ("latest_per_key", reports.run_latest_per_key, reports.LATEST_PER_KEY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, scale, name, fn, sql):
    d = f"{data_root}/{scale}"
    got = spark_rows_utc(spark, fn(spark, d))
    want = duck(d, sql)
    assert bag(got) == bag(want)


def test_gold_schema(spark, sf0001):
    df = marts.run_monthly_sales_summary(spark, sf0001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("ym", "string"), ("buyer_count", "bigint"), ("transaction_count", "bigint"), ("total_sales", "bigint")]
    labelled = marts.run_native_gold_labelled(spark, sf0001)
    assert labelled.columns == ["年月", "購入者数", "取引件数", "総売上"]
