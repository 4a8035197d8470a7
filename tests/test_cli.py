"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import sys

from cartledger.__main__ import available_jobs, main
from cartledger.operators import reports
from cartledger.plans import message_jobs, user_reports
from cartledger.sources.__main__ import main as publish_main
from cartledger.sources.topic import read_topic
from cartledger.streaming.__main__ import main as ingest_main


def test_every_plan_job_is_available():
    jobs = available_jobs()
    for name in ("spend_by_age", "ingest_purchase_stream", "stream_messages", "dashboard",
                 "number_lines", "cells_to_rows", "purchase_amount_model"):
        assert name in jobs


def test_runs_a_job_and_writes_it(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "spend")
    monkeypatch.setattr(sys, "argv", ["cartledger", "spend_by_age", sf001, "--out", out])
    main()
    expected = available_jobs()["spend_by_age"](spark, sf001).collect()
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=repr) == \
        sorted(map(tuple, expected), key=repr)


def test_ingest_drains_a_landed_topic_into_user_sales(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(sys, "argv", ["ingest", str(tmp_path / "user_sales"), "--drain",
                                      "--landed", f"{sf001}/sale_messages.parquet"])
    ingest_main()
    users = spark.newSession().table("user_sales")
    expected = message_jobs.user_totals_from_messages(spark, sf001)
    assert users.count() == expected.count()
    # Reports read the live table and leave it alone.
    found = reports.demographic_reports(users).collect()
    by_city = {r.city_category: (r.users, r.money_spend) for r in found if r.report == "spend_by_city"}
    assert by_city == {r.city_category: (r.item_purchase, r.money_spend)
                       for r in reports.spend_by_city(users).collect()}
    for name in reports.DEMOGRAPHIC_REPORTS:
        assert sum(r.users for r in found if r.report == name) == users.count()


def test_long_texts_that_differ_late_stay_apart(spark, tmp_path):
    # Made-up ages that agree in their first 200 characters.
    spark.createDataFrame([(1, "F", "x" * 200 + end, 0, "A", "1", 0, 1.0, 1) for end in "ab"],
                          "user_id bigint, gender string, age string, occupation int, city_category string, "
                          "stay_in_current_city_years string, marital_status int, money_spend double, "
                          "no_of_purchase bigint").write.parquet(str(tmp_path / "user_summary.parquet"))
    assert user_reports.spend_by_age(spark, str(tmp_path)).count() == 2


def test_text_files_are_published_in_batches(spark, tmp_path, monkeypatch):
    for name, lines in (("b.csv", "b1\r\nb2"), ("a.csv", "a1\n\na3\n")):
        (tmp_path / name).write_text(lines, newline="")
    topic = str(tmp_path / "topic")
    monkeypatch.setattr(sys, "argv", ["publish", str(tmp_path / "a.csv"), str(tmp_path / "b.csv"), "--start", "5",
                                      "--topic-folder", topic, "--batch-messages", "2"])
    publish_main()
    found = read_topic(spark, topic)
    assert sorted((r.key, r.value) for r in found.collect()) == [
        ("5", "a1"), ("6", ""), ("7", "a3"), ("8", "b1"), ("9", "b2")]
    assert found.select("partition", "offset").distinct().count() == 5
    assert found.select("timestamp").distinct().count() == 3
