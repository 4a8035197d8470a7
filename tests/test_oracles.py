"""Every job with an exact answer against its reference SQL, run by DuckDB
over the same landed tables (regular data and the odd-rows copy)."""

from __future__ import annotations

import pytest

from cartledger.plans import message_jobs, sale_jobs, store_jobs, stream_jobs, user_reports
from tests.frames import differences, duckdb_rows

CASES = [
    (message_jobs.entry_spend_by_age, message_jobs.ENTRY_SPEND_BY_AGE_SQL),
    (message_jobs.user_totals_from_messages, message_jobs.USER_TOTALS_FROM_MESSAGES_SQL),
    (message_jobs.parse_sales, message_jobs.PARSE_SALES_SQL),
    (message_jobs.message_payload, message_jobs.MESSAGE_PAYLOAD_SQL),
    (message_jobs.reject_short_lines, message_jobs.REJECT_SHORT_LINES_SQL),
    (message_jobs.split_fields, message_jobs.SPLIT_FIELDS_SQL),
    (message_jobs.int_or_zero, message_jobs.INT_OR_ZERO_SQL),
    (message_jobs.double_or_zero, message_jobs.DOUBLE_OR_ZERO_SQL),
    (message_jobs.late_messages, message_jobs.LATE_MESSAGES_SQL),
    (message_jobs.resent_lines, message_jobs.RESENT_LINES_SQL),
    (message_jobs.latest_profile_by_message_time, message_jobs.LATEST_PROFILE_BY_MESSAGE_TIME_SQL),
    (message_jobs.sale_line_quality_report, message_jobs.SALE_LINE_QUALITY_REPORT_SQL),
    (message_jobs.dedupe_landed_messages, message_jobs.DEDUPE_LANDED_MESSAGES_SQL),
    (sale_jobs.user_sales, sale_jobs.USER_SALES_SQL),
    (sale_jobs.latest_user_profile, sale_jobs.LATEST_USER_PROFILE_SQL),
    (sale_jobs.running_user_totals, sale_jobs.RUNNING_USER_TOTALS_SQL),
    (sale_jobs.user_profile_changes, sale_jobs.USER_PROFILE_CHANGES_SQL),
    (sale_jobs.user_profile_history, sale_jobs.USER_PROFILE_HISTORY_SQL),
    (sale_jobs.products_bought_together, sale_jobs.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sale_jobs.product_offers, sale_jobs.PRODUCT_OFFERS_SQL),
    (message_jobs.shopping_sessions, message_jobs.SHOPPING_SESSIONS_SQL),
    (message_jobs.purchase_limit_breaches, message_jobs.PURCHASE_LIMIT_BREACHES_SQL),
    (message_jobs.uniform_user_sales, message_jobs.UNIFORM_USER_SALES_SQL),
    (store_jobs.store_corrections, store_jobs.STORE_CORRECTIONS_SQL),
    (stream_jobs.files_to_live_reports, stream_jobs.FILE_REPORTS_SQL),
    (stream_jobs.live_demographic_reports, stream_jobs.LIVE_REPORTS_SQL),
    (stream_jobs.ingest_with_history, stream_jobs.INGEST_WITH_HISTORY_SQL),
    (sale_jobs.nest_sales, sale_jobs.NEST_SALES_SQL),
    (sale_jobs.purchase_measures, sale_jobs.PURCHASE_MEASURES_SQL),
    (sale_jobs.product_popularity, sale_jobs.PRODUCT_POPULARITY_SQL),
    (sale_jobs.category_purchases_by_age, sale_jobs.CATEGORY_PURCHASES_BY_AGE_SQL),
    (sale_jobs.spend_per_batch, sale_jobs.SPEND_PER_BATCH_SQL),
    (user_reports.users_by_gender, user_reports.USERS_BY_GENDER_SQL),
    (user_reports.users_by_age_gender, user_reports.USERS_BY_AGE_GENDER_SQL),
    (user_reports.spend_by_age, user_reports.SPEND_BY_AGE_SQL),
    (user_reports.spend_by_city, user_reports.SPEND_BY_CITY_SQL),
    (user_reports.spend_by_marital_status, user_reports.SPEND_BY_MARITAL_STATUS_SQL),
    (user_reports.spend_by_stay_years, user_reports.SPEND_BY_STAY_YEARS_SQL),
    (user_reports.spend_by_city_and_stay_years, user_reports.SPEND_BY_CITY_AND_STAY_YEARS_SQL),
    (user_reports.view_age_money, user_reports.VIEW_AGE_MONEY_SQL),
    (user_reports.view_city_age_money, user_reports.VIEW_CITY_AGE_MONEY_SQL),
    (user_reports.view_city_money, user_reports.VIEW_CITY_MONEY_SQL),
    (user_reports.view_marital_age_gender_purchases,
     user_reports.VIEW_MARITAL_AGE_GENDER_PURCHASES_SQL),
    (user_reports.view_stay_purchases, user_reports.VIEW_STAY_PURCHASES_SQL),
    (user_reports.dashboard, user_reports.DASHBOARD_SQL),
    (user_reports.number_of_records, user_reports.NUMBER_OF_RECORDS_SQL),
    (user_reports.ordered_view, user_reports.ORDERED_VIEW_SQL),
    (user_reports.demographic_cube, user_reports.DEMOGRAPHIC_CUBE_SQL),
    (user_reports.top_spenders, user_reports.TOP_SPENDERS_SQL),
    (user_reports.top_spenders_by_city, user_reports.TOP_SPENDERS_BY_CITY_SQL),
    (user_reports.spend_share_by_age_gender, user_reports.SPEND_SHARE_BY_AGE_GENDER_SQL),
    (user_reports.average_spend_by_age, user_reports.AVERAGE_SPEND_BY_AGE_SQL),
    (user_reports.user_spend_histogram, user_reports.USER_SPEND_HISTOGRAM_SQL),
    (user_reports.round_money, user_reports.ROUND_MONEY_SQL),
    (user_reports.bounded_strings, user_reports.BOUNDED_STRINGS_SQL),
    (user_reports.flatten_user_summary, user_reports.FLATTEN_USER_SUMMARY_SQL),
    (store_jobs.sql_over_user_sales, user_reports.SPEND_BY_AGE_SQL),
    (store_jobs.rows_to_cells, store_jobs.ROWS_TO_CELLS_SQL),
    (store_jobs.cells_to_rows, store_jobs.CELLS_TO_ROWS_SQL),
    (store_jobs.reload_user_sales_from_cells, store_jobs.CELLS_TO_ROWS_SQL),
    (store_jobs.scan_sale_lines, store_jobs.SCAN_SALE_LINES_SQL),
    (store_jobs.number_lines, store_jobs.NUMBER_LINES_SQL),
    (store_jobs.replay_exports_to_topic, store_jobs.NUMBER_LINES_SQL),
    (store_jobs.publish_messages, store_jobs.PUBLISH_MESSAGES_SQL),
    (store_jobs.backfill_user_sales_from_exports, store_jobs.BACKFILL_USER_SALES_FROM_EXPORTS_SQL),
    (stream_jobs.create_user_sales, user_reports.USER_SALES_TABLE_SQL),
    (stream_jobs.scan_user_sales, user_reports.USER_SALES_TABLE_SQL),
    (stream_jobs.reset_user_sales, user_reports.USER_SALES_TABLE_SQL),
    (stream_jobs.ingest_purchase_stream, stream_jobs.INGESTED_USER_SALES_SQL),
    (stream_jobs.stream_rate_limited, stream_jobs.INGESTED_USER_SALES_SQL),
    (stream_jobs.compact_user_sales, stream_jobs.INGESTED_USER_SALES_SQL),
    (stream_jobs.quarantined_messages, message_jobs.REJECT_SHORT_LINES_SQL),
    (stream_jobs.stream_messages_job, stream_jobs.STREAMED_MESSAGES_SQL),
    (stream_jobs.stream_user_totals, sale_jobs.USER_SALES_SQL),
    (stream_jobs.upsert_user_sales, sale_jobs.USER_SALES_SQL),
    (stream_jobs.stream_running_totals, stream_jobs.STREAM_RUNNING_TOTALS_SQL),
    (stream_jobs.spend_per_hour_by_city, stream_jobs.SPEND_PER_HOUR_BY_CITY_SQL),
    (stream_jobs.append_sale_details, stream_jobs.APPENDED_SALE_DETAILS_SQL),
    (stream_jobs.dashboard_from_stream, stream_jobs.STREAM_DASHBOARD_SQL),
    (stream_jobs.trending_products, stream_jobs.TRENDING_PRODUCTS_SQL),
    (stream_jobs.stream_micro_batches, stream_jobs.INGESTED_USER_SALES_SQL),
    (stream_jobs.stream_checkpoint_resume, stream_jobs.INGESTED_USER_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir).collect()
    want = duckdb_rows(data_dir, sql)
    assert differences(got, want) == []
