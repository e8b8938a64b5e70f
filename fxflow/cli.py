"""Command-line entry points for the ingest streams and batch jobs.

Examples::

    python -m fxflow.cli transactions-in-eur --kafka broker:9092 \\
        --customers /data/customer.csv --rates /data/exchange_rate.csv \\
        --facts /warehouse/eur_facts --quarantine /warehouse/quarantine \\
        --checkpoint /checkpoints/eur_facts

    python -m fxflow.cli rate-ingest --topics-dir /bus/export \\
        --rates-table /warehouse/rates --quarantine /warehouse/rate_rejects \\
        --checkpoint /checkpoints/rates --trigger "30 seconds"

    python -m fxflow.cli report monthly_country_summary --data /data/tables --out /reports/monthly

Customer and rate files may be CSV (with a header, columns bound by name)
or Parquet.  The caller's cluster settings (master, shuffle partitions,
checkpoint folder) come from ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fxflow import schemas
from fxflow.operators import dimensions
from fxflow.operators.joins import bounded_broadcast
from fxflow.sources import read_csv
from fxflow.streaming import ingest
from fxflow.streaming.source import TopicSource


def _read_file(spark: SparkSession, path: str, schema) -> DataFrame:
    if path.endswith(".csv") or path.endswith(".csv/"):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _source(args, topic: str) -> TopicSource:
    names = {topic: args.topic} if args.topic else {}
    if args.kafka:
        return TopicSource(args.kafka, "kafka", starting=args.starting, names=names)
    return TopicSource(args.topics_dir, "parquet", file_glob=args.topics_glob, names=names)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="fxflow")
    sub = p.add_subparsers(dest="cmd", required=True)
    for name in ("transactions-in-eur", "rate-ingest"):
        s = sub.add_parser(name)
        g = s.add_mutually_exclusive_group(required=True)
        g.add_argument("--kafka", help="bootstrap servers")
        g.add_argument("--topics-dir", help="folder of stored topic records")
        s.add_argument("--topics-glob", default=None)
        s.add_argument("--topic", default=None, help="name of the topic, where it is not the usual one")
        s.add_argument("--starting", default="earliest", choices=["earliest", "latest"])
        s.add_argument("--quarantine", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--trigger", default=None, help='e.g. "30 seconds"; default drains and stops')
        if name == "transactions-in-eur":
            s.add_argument("--customers", required=True)
            s.add_argument("--rates", required=True)
            s.add_argument("--facts", required=True)
        else:
            s.add_argument("--rates-table", required=True)
    r = sub.add_parser("report")
    r.add_argument("job")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"fxflow-{args.cmd}").getOrCreate()
    if args.cmd == "transactions-in-eur":
        customers = dimensions.clean_customers(_read_file(spark, args.customers, schemas.CUSTOMERS)).persist()
        quotes = bounded_broadcast(dimensions.clean_rates(_read_file(spark, args.rates, schemas.RATES)))
        qs = ingest.start_transactions_in_eur(spark, _source(args, schemas.TRANSACTIONS_TOPIC), customers, quotes, args.facts,
                                              args.quarantine, args.checkpoint, args.trigger)
        ingest.await_all(qs)
    elif args.cmd == "rate-ingest":
        qs = ingest.start_rate_ingest(spark, _source(args, schemas.RATES_TOPIC), args.rates_table, args.quarantine,
                                      args.checkpoint, args.trigger)
        ingest.await_all(qs)
    else:
        from fxflow.plans import batch
        getattr(batch, args.job)(spark, args.data).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
