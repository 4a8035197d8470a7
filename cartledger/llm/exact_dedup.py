"""Removes documents whose texts are identical, without moving frequent ones.

A Misra-Gries sketch names the digests that may be frequent. Their groups are counted
exactly and their winners, a bounded number, are sent to every task, which settles
those rows where they are. The groups left are small enough for an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartledger.session import materialize

FREQUENT = 1024  # digests settled by broadcast
TRACKED = 8192  # counters of the sketch


def text_digest() -> F.Column:
    """SHA-256 of a document's text in UTF-8, lower-case hex; NULL counts as empty."""
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def frequent_winners(rows: DataFrame) -> DataFrame:
    """The winner and size of each group that the sketch finds frequent.

    ``rows`` has digest, key (its first bits) and order, a struct whose largest value
    wins. At most ``FREQUENT`` keys come back.
    """
    top = rows.agg(F.expr(f"approx_top_k(key, {FREQUENT}, {TRACKED})").alias("top"))
    keys = top.select(F.explode("top.item").alias("key"))
    return (rows.join(F.broadcast(keys), "key", "left_semi").groupBy("digest")
            .agg(F.max("order").alias("winner"), F.count("*").alias("size")))


def _key(digest: F.Column) -> F.Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def group_copies(docs: DataFrame) -> DataFrame:
    """Find the copies among documents (doc_id, text).

    Returns one row per document: doc_id, keep_id (the largest doc_id with that text),
    group_size, kept and text_sha256. Of repeated rows one is kept; a NULL doc_id stays
    only where no copy has an id; a NULL text equals an empty one.
    """
    rows = materialize(docs.select("doc_id", text_digest().alias("digest"))
                       .withColumn("key", _key(F.col("digest")))
                       .withColumn("order", F.struct("doc_id", F.monotonically_increasing_id())),
                       "text-digests")
    marked = rows.join(F.broadcast(frequent_winners(rows)), "digest", "left")
    group = Window.partitionBy("digest")
    rest = (marked.where("winner IS NULL")
            .withColumn("winner", F.max("order").over(group))
            .withColumn("size", F.count("*").over(group)))
    return marked.where("winner IS NOT NULL").unionByName(rest).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("order") == F.col("winner")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one whole row of each group of equal texts, that with the largest doc_id.

    Rows of frequent texts that lose are dropped before anything is shuffled.
    """
    # The rows travel as one column, so that no column of theirs can clash with another.
    marked = docs.select(F.struct("*").alias("row"), "doc_id", text_digest().alias("digest"))
    ids = marked.select("digest", F.struct("doc_id").alias("order")).withColumn("key", _key(F.col("digest")))
    winners = F.broadcast(frequent_winners(materialize(ids, "text-digests")).drop("size"))
    marked = marked.join(winners, "digest", "left")
    # Repeated rows of a winner are equal; each task passes on one at most.
    frequent = marked.where(F.col("winner").isNotNull() & F.col("doc_id").eqNullSafe(F.col("winner.doc_id"))
                            ).dropDuplicates(["digest"])
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id")))
    rest = marked.where("winner IS NULL").withColumn("place", place).where("place = 1").drop("place")
    return frequent.unionByName(rest).select("row.*")
