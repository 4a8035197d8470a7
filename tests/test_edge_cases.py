"""Header lines of export files and totals beyond whole numbers."""

from cartledger.operators.reports import user_spend_histogram
from cartledger.plans.store_jobs import HEADER, without_headers


def test_a_first_line_that_is_a_sale_stays(spark):
    rows = [("a", 0, HEADER), ("b", 0, "\ufeff" + HEADER + "\r"), ("c", 0, "1000555,P1,F"),
            ("c", 13, HEADER), ("d", 0, None),
            ("e", 0, HEADER + ",Note")]
    kept = without_headers(spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string"))
    assert {(r.file_path, r.byte_offset) for r in kept.collect()} == {("c", 0), ("c", 13), ("d", 0), ("e", 0)}


def test_an_overlong_total_does_not_stop_the_histogram(spark):
    users = spark.createDataFrame([(1e20,), (15000.0,)], "money_spend double")
    got = {r.bucket_start: r.users for r in user_spend_histogram(users).collect()}
    assert got == {None: 1, 10000: 1}
