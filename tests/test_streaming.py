"""Stream ingest laws: batch splits, restarts and rate limits never change totals."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartledger.operators import reports
from cartledger.plans import store_jobs, stream_jobs
from cartledger.session import shared_root, table_path
from cartledger.sources.topic import land_messages, stream_messages
from cartledger.store.tables import user_sales_table
from cartledger.streaming import copies, start_stream
from cartledger.schema import MESSAGE_SCHEMA
from tests.fixtures import GOLDEN_LINES, GOLDEN_USERS, golden_messages


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def run_to_end(spark, writer):
    start_stream(writer.trigger(availableNow=True), spark).awaitTermination()


def land_in_parts(spark, topic, parts):
    """Land the golden feed as one segment file per part, keeping the line numbers."""
    first = 1
    for part in parts:
        land_messages(golden_messages(spark, part, first_key=first).coalesce(1), topic)
        first += len(part)


def test_replayed_batch_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="replay-", dir=shared_root(spark))
    table = user_sales_table(spark, f"{folder}/users", name="replayed_users").create()
    batch = spark.createDataFrame(GOLDEN_USERS, table.schema)
    table.write_batch(batch, 0)
    before = rows(table.current())
    table.write_batch(batch, 0)
    assert rows(table.current()) == before


def test_create_twice_keeps_contents(spark):
    folder = tempfile.mkdtemp(prefix="create-", dir=shared_root(spark))
    table = user_sales_table(spark, f"{folder}/users", name="created_users").create()
    table.write_batch(spark.createDataFrame(GOLDEN_USERS, table.schema), 0)
    table.create()
    assert rows(spark.table("created_users")) == GOLDEN_USERS


def test_published_offsets_stay_unique_across_appends(spark):
    from cartledger.sources.topic import publish_messages, read_topic
    folder = tempfile.mkdtemp(prefix="publish-", dir=shared_root(spark))
    publish_messages(golden_messages(spark), f"{folder}/t", segment_messages=3)
    publish_messages(golden_messages(spark), f"{folder}/t", segment_messages=3)
    topic = read_topic(spark, f"{folder}/t")
    assert topic.count() == 16
    assert topic.select("topic", "partition", "offset").distinct().count() == 16
    assert topic.groupBy("key", "value").count().where("count != 2").count() == 0


def test_a_reset_survives_a_restart_before_any_write(spark):
    folder = tempfile.mkdtemp(prefix="reset-restart-", dir=shared_root(spark))
    table = user_sales_table(spark, f"{folder}/users", name="reset_restart_users").create()
    table.write_batch(spark.createDataFrame(GOLDEN_USERS, table.schema), 0)
    table.reset()
    # A new process finds the table again from its folder alone.
    again = user_sales_table(spark, f"{folder}/users", name="reset_restart_users").create()
    assert again.current().count() == 0


def test_detail_table_keeps_the_greatest_write_through_compaction(spark):
    from cartledger.store.tables import sale_detail_table
    folder = tempfile.mkdtemp(prefix="details-", dir=shared_root(spark))
    table = sale_detail_table(spark, f"{folder}/details", name="compacted_details").create()
    columns = [f.name for f in table.schema.fields] + ["partition", "offset"]
    line = (1, 101, "P001", "F", "0-17", 10, "A", "2", 0, 3, 0, 0)
    newer = spark.createDataFrame([line + (100.0, 0, 5)], columns)
    older = spark.createDataFrame([line + (50.0, 0, 3)], columns)
    table.write_batch(newer, 0)
    table.write_batch(older, 1)
    assert [r.purchase for r in table.current().collect()] == [100.0]
    table.fold()
    assert [r.purchase for r in table.current().collect()] == [100.0]


def user(user_id, spend, count=1):
    return (user_id, "F", "18-25", 1, "A", "0", 0, spend, count)


def test_tables_of_one_name_keep_their_own_rows(spark):
    folder = tempfile.mkdtemp(prefix="names-", dir=shared_root(spark))
    first = user_sales_table(spark, f"{folder}/a", name="shared_name").create()
    second = user_sales_table(spark, f"{folder}/b", name="shared_name").create()
    first.write_batch(spark.createDataFrame([user(1, 5.0)], first.schema), 0)
    result = first.latest()
    second.write_batch(spark.createDataFrame([user(2, 7.0)], second.schema), 1)
    first.write_batch(spark.createDataFrame([user(1, 9.0, 2)], first.schema), 1)
    # A result keeps the rows of the moment it was asked for.
    assert rows(result) == [user(1, 5.0)]
    assert rows(first.latest()) == [user(1, 9.0, 2)]
    assert rows(second.latest()) == [user(2, 7.0)]
    # Any session of the catalog reads the table created last by its name.
    assert rows(spark.newSession().table("shared_name")) == [user(2, 7.0)]


def test_failed_writes_leave_the_table_as_it_was(spark):
    folder = tempfile.mkdtemp(prefix="failed-", dir=shared_root(spark))
    table = user_sales_table(spark, f"{folder}/users", name="failed_users").create()
    good = spark.createDataFrame([user(1, 5.0), user(2, 6.0)], table.schema)
    table.write_batch(good, 0)
    failing = good.withColumn("money_spend", F.raise_error(F.lit("lost")).cast("double"))
    for write in (lambda: table.write_batch(failing, 1), lambda: table.replace(failing)):
        with pytest.raises(Exception, match="lost"):
            write()
        assert rows(table.current()) == rows(table.latest()) == rows(good)
        again = user_sales_table(spark, f"{folder}/users", name="failed_users").create()
        assert rows(again.current()) == rows(good)


def test_the_log_is_folded_as_it_grows(spark):
    folder = tempfile.mkdtemp(prefix="folds-", dir=shared_root(spark))
    table = user_sales_table(spark, f"{folder}/users", name="folded_users").create()
    table.fold_every = 3
    for batch in range(6):
        table.write_batch(spark.createDataFrame([user(batch % 2, float(batch))], table.schema),
                          batch)
    # Replaying a folded batch changes nothing.
    table.write_batch(spark.createDataFrame([user(1, 3.0)], table.schema), 3)
    assert len(table.log.folders) <= 3
    assert rows(table.current()) == rows(table.latest()) == [user(0, 4.0), user(1, 5.0)]


def test_a_table_is_listed_only_when_opened(spark, monkeypatch):
    from cartledger.store import changelog
    folder = tempfile.mkdtemp(prefix="listed-", dir=shared_root(spark))
    table = user_sales_table(spark, f"{folder}/users", name="listed_users").create()
    listed = []
    monkeypatch.setattr(changelog, "folders_with", lambda *args: listed.append(args) or [])
    for batch in range(5):
        table.write_batch(spark.createDataFrame([user(batch, 1.0)], table.schema), batch)
    assert listed == [] and table.current().count() == 5


def test_old_folds_of_the_detail_table_are_not_written_again(spark):
    from cartledger.store.tables import sale_detail_table
    folder = tempfile.mkdtemp(prefix="detail-folds-", dir=shared_root(spark))
    table = sale_detail_table(spark, f"{folder}/details", name="folded_details").create()
    table.fold_every = 2
    columns = [f.name for f in table.schema.fields] + ["partition", "offset"]
    for batch in range(5):
        line = (batch % 4, 101, "P001", "F", "0-17", 10, "A", "2", 0, 3, 0, 0, float(batch), 0, batch)
        table.write_batch(spark.createDataFrame([line], columns), batch)
    assert sorted(table.log.folders) == [1, 3, 4]
    again = sale_detail_table(spark, f"{folder}/details", name="folded_details").create()
    assert sorted(again.log.folders) == [1, 3, 4]
    for found in (table.current(), again.latest()):
        assert sorted((r.seq, r.purchase) for r in found.collect()) == [(0, 4.0), (1, 1.0), (2, 2.0), (3, 3.0)]


@given(st.sets(st.integers(0, copies.BLOCK_OFFSETS - 1), max_size=40))
def test_seen_ranges_come_back(places):
    seen = np.zeros(copies.BLOCK_OFFSETS, dtype=bool)
    seen[list(places)] = True
    assert np.array_equal(copies.seen_places(copies.seen_ranges(seen)), seen)


def test_seen_messages_take_little_state(spark):
    folder = tempfile.mkdtemp(prefix="ranges-", dir=shared_root(spark))
    feed = golden_messages(spark, GOLDEN_LINES * 1500)
    land_messages(feed.coalesce(1), f"{folder}/topic")
    land_messages(feed.where("offset % 3 = 0").coalesce(1), f"{folder}/topic")
    source = stream_messages(spark, f"{folder}/topic", max_files_per_batch=1)
    found = []
    query = start_stream(copies.once(source).writeStream.option("checkpointLocation", f"{folder}/cp")
                         .foreachBatch(lambda batch, _: found.extend(batch.collect()))
                         .trigger(availableNow=True), spark)
    query.awaitTermination()
    assert sorted(found) == sorted(feed.collect())
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def sale_message(offset, user_id, purchase, hour=10, product="P1", city="A", age="26-35"):
    line = f"{user_id},{product},F,{age},1,{city},1,0,1,,,{purchase}"
    return (str(offset), line, "purchases", offset % 2, offset, dt.datetime(2026, 11, 27, hour, offset % 60))


def land_batches(spark, topic, batches):
    for batch in batches:
        land_messages(spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1), topic)


def test_queries_leave_a_live_table_alone(spark, sf001):
    folder = tempfile.mkdtemp(prefix="live-table-", dir=shared_root(spark))
    table = user_sales_table(spark, f"{folder}/users").create()
    table.write_batch(spark.createDataFrame([user(1, 5.0), user(2, 6.0)], table.schema), 0)
    landed = store_jobs.sql_over_user_sales(spark, sf001, "SELECT count(*) AS n FROM user_sales")
    live_rows = store_jobs.sql_over_user_sales(spark, sf001, "SELECT sum(money_spend) AS s FROM user_sales",
                                               table="user_sales")
    assert landed.first().n > 2 and live_rows.first().s == 11.0
    found = stream_jobs.live_demographic_reports(spark, sf001, table="user_sales")
    assert {(r.report, r.users) for r in found.collect()} == {(name, 2) for name in reports.DEMOGRAPHIC_REPORTS}
    assert store_jobs.demographic_reports(spark, sf001, table="user_sales").count() == 6
    assert rows(spark.table("user_sales")) == [user(1, 5.0), user(2, 6.0)]


@pytest.mark.parametrize("interval", ["0 seconds", "1 second"])
def test_the_interval_changes_no_total(spark, sf001, interval):
    found = stream_jobs.stream_micro_batches(spark, sf001, interval)
    assert found.agg(F.sum("no_of_purchase"), F.count("*")).first() == \
        stream_jobs.ingest_purchase_stream(spark, sf001).agg(F.sum("no_of_purchase"), F.count("*")).first()


def test_packed_rows_come_back_once_and_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="packed-", dir=shared_root(spark))
    feed = [(None, None, "a", 0, 4095, dt.datetime(1969, 12, 31, 23, 59, 59, 999999)), ("1", "", "a", 0, 4096, None),
            ("2", "\u00e9,\n", "a", 1, 4096, dt.datetime(2026, 7, 1)), ("3", "x", "b", 1, 4096, None),
            ("4", "y", None, None, 7, None)]
    land_batches(spark, f"{folder}/topic", [feed + feed[:2], feed[1:]])
    source = stream_messages(spark, f"{folder}/topic", max_files_per_batch=1)
    found = []
    run_to_end(spark, copies.once(source).writeStream.option("checkpointLocation", f"{folder}/cp")
               .foreachBatch(lambda batch, _: found.extend(map(tuple, batch.collect()))))
    assert sorted(found, key=repr) == sorted(feed, key=repr)


def test_small_batches_checkpoint_only_changes_in_few_partitions(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="small-", dir=shared_root(spark))
    land_in_parts(spark, table_path(folder, "sale_messages"), [GOLDEN_LINES[:4], GOLDEN_LINES[4:]])
    monkeypatch.setattr(stream_jobs, "new_run_folder", lambda spark, job: f"{folder}/{job}")
    for job, query in (("rate_limited", stream_jobs.stream_rate_limited), ("compact", stream_jobs.compact_user_sales)):
        assert rows(query(spark, folder, 4)) == GOLDEN_USERS
        state = Path(folder, job, "user_sales/gen-0/checkpoint/totals/state/0")
        assert len([p for p in state.iterdir() if p.name.isdigit()]) == stream_jobs.SMALL_BATCH_STATE_PARTITIONS
        assert list(state.glob("*/*.changelog"))
