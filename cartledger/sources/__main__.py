"""Publish text files of sale lines to a topic.

    python -m cartledger.sources FILE... (--topic-folder PATH | --brokers HOSTS)
        [--topic purchases] [--start 1] [--batch-messages 100000]

Lines are numbered over all files, in the order of their paths. Each number is the key of
the line's message.
"""

from __future__ import annotations

import argparse

from cartledger.session import build_session
from cartledger.sources.lines import number_lines, read_text_lines
from cartledger.sources.topic import publish_in_batches


def main() -> None:
    """Parse the command line and publish the files."""
    parser = argparse.ArgumentParser(prog="cartledger.sources", description=__doc__.split("\n\n")[0])
    parser.add_argument("files", nargs="+", help="files, folders or patterns")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--topic-folder", help="folder of a topic kept as Parquet files")
    target.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", default="purchases")
    parser.add_argument("--start", type=int, default=1, help="number of the first line")
    parser.add_argument("--batch-messages", type=int, default=100_000, help="most messages published at a time")
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session("cartledger-publish", master=args.master)
    lines = read_text_lines(spark, args.files)
    publish_in_batches(
        number_lines(lines, args.start, order_cols=["file_path", "split_start", "split_row"]),
        args.topic_folder, brokers=args.brokers, topic=args.topic, batch_messages=args.batch_messages)


if __name__ == "__main__":
    main()
