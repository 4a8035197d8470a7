"""The six-report job stores every report and returns them together."""

from __future__ import annotations

import json

from cartledger.plans import store_jobs, user_reports
from tests.frames import duckdb_rows

REPORTS = {
    "users_by_gender": (user_reports.USERS_BY_GENDER_SQL, ["gender"]),
    "users_by_age_gender": (user_reports.USERS_BY_AGE_GENDER_SQL, ["age", "gender"]),
    "spend_by_age": (user_reports.SPEND_BY_AGE_SQL, ["age"]),
    "spend_by_city": (user_reports.SPEND_BY_CITY_SQL, ["city_category"]),
    "spend_by_marital_status": (user_reports.SPEND_BY_MARITAL_STATUS_SQL, ["marital_status"]),
    "spend_by_stay_years": (user_reports.SPEND_BY_STAY_YEARS_SQL, ["stay_in_current_city_years"]),
}


def test_demographic_reports_match_each_report(spark, sf001):
    got = {}
    for r in store_jobs.demographic_reports(spark, sf001).collect():
        got.setdefault(r.report, {})[r.group] = (r.money_spend, r.users)
    assert set(got) == set(REPORTS)
    for name, (sql, keys) in REPORTS.items():
        want = duckdb_rows(sf001, sql)
        assert len(got[name]) == len(want)
        for row in want:
            group = json.dumps(dict(zip(keys, row[:len(keys)])), separators=(",", ":"))
            money, users = got[name][group]
            assert users == row[-1]
            if "spend" in name:
                assert float(money) == float(row[len(keys) + (1 if "marital" in name else 0)])


def test_quality_checks_partition_every_message(spark, data_root):
    from cartledger.plans import message_jobs
    from cartledger.sources import tables
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        counts = {r.check: r.messages
                  for r in message_jobs.sale_line_quality_report(spark, data_dir).collect()}
        assert len(counts) == 9
        assert counts["null_value"] + counts["short_line"] + counts["parsed"] == \
            tables.messages(spark, data_dir).count()


def test_rejected_messages_are_stored_while_all_are_counted(spark, data_root, tmp_path):
    from cartledger.operators import parse
    from cartledger.sources import tables
    landed = tables.messages(spark, f"{data_root}/odd", ["key", "value"])
    counts = {r.check: r.messages for r in parse.quality_counts(landed, str(tmp_path / "some")).collect()}
    stored, rejected = spark.read.parquet(str(tmp_path / "some")), parse.reject_short_lines(landed)
    assert stored.exceptAll(rejected).isEmpty() and rejected.exceptAll(stored).isEmpty()
    assert stored.count() == counts["null_value"] + counts["short_line"]
    for name, none in (("limit", landed.limit(0)), ("filter", landed.where("key = 'no such key'"))):
        empty = parse.quality_counts(none, str(tmp_path / name)).collect()
        assert [r.messages for r in empty] == [0] * 9
