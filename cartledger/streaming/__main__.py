"""Keep the per-user totals table current until stopped.

    python -m cartledger.streaming TABLE_LOCATION (--landed PATH | --brokers HOSTS)
        [--topic purchases] [--interval "5 seconds"] [--max-messages N] [--drain]

The table is registered as user_sales. With ``--drain`` the run ends once the messages
that are there have been read; a later run goes on where this one ended.
"""

from __future__ import annotations

import argparse

from cartledger.session import build_session
from cartledger.sources.topic import stream_messages
from cartledger.store.tables import user_sales_table
from cartledger.streaming.ingest import DEFAULT_INTERVAL, start_ingest


def main() -> None:
    """Parse the command line and run the ingest."""
    parser = argparse.ArgumentParser(prog="cartledger.streaming", description=__doc__.split("\n\n")[0])
    parser.add_argument("location")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landed", help="folder of a topic landed as Parquet files")
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", default="purchases")
    parser.add_argument("--interval", default=DEFAULT_INTERVAL)
    parser.add_argument("--max-messages", type=int, help="most messages of a batch, with --brokers")
    parser.add_argument("--drain", action="store_true")
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session("cartledger-ingest", master=args.master)
    messages = stream_messages(spark, args.landed, brokers=args.brokers, topic=args.topic,
                               max_messages_per_batch=args.max_messages)
    # Kafka delivers each offset once; a landed topic can hold copies.
    start_ingest(messages, user_sales_table(spark, args.location), interval=args.interval,
                 bounded=args.drain, dedupe=not args.brokers).await_termination()


if __name__ == "__main__":
    main()
