"""Command line for the batch jobs, for `spark-submit` or `python -m shoplens`.

    python -m shoplens etl --raw /data/raw --out /data/marts
    python -m shoplens etl --raw /data/raw_csv --format csv --out /data/marts
    python -m shoplens etl-csv --raw /data/raw --out /data/marts_csv
    python -m shoplens export-bom --raw /data/raw --out /data/export
    python -m shoplens catalog --raw /data/raw --database marts
    python -m shoplens refresh --store /data/events --late /data/raw --out /data/marts
    python -m shoplens report --marts /data/marts
    python -m shoplens demo --work /data/demo --profile small
    python -m shoplens stream --source /data/incoming --mart daily_overview --work /data/stream/daily

Each command prints the rows it wrote (or the report tables) and exits
non-zero on failure. The Spark session comes from the launcher's settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoplens.plans import jobs, synth
from shoplens.sources import raw
from shoplens.streaming import marts as stream_marts
from shoplens.streaming import source


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shoplens", description="E-commerce behaviour marts on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="build the four marts as parquet folders")
    etl.add_argument("--raw", required=True)
    etl.add_argument("--out", required=True)
    etl.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for name, text in (("etl-csv", "daily, category and top-item marts as single-file CSV folders"),
                       ("export-bom", "one CSV file with a byte-order mark per mart")):
        c = sub.add_parser(name, help=text)
        c.add_argument("--raw", required=True)
        c.add_argument("--out", required=True)
    cat = sub.add_parser("catalog", help="publish the marts as catalog tables")
    cat.add_argument("--raw", required=True)
    cat.add_argument("--database", required=True)
    ref = sub.add_parser("refresh", help="add a late delivery to the event store and rebuild the marts")
    ref.add_argument("--store", required=True)
    ref.add_argument("--late", required=True, help="raw folder holding the late delivery")
    ref.add_argument("--out", required=True)
    ref.add_argument("--delivery", default="late")
    rep = sub.add_parser("report", help="print the report tables of stored parquet marts")
    rep.add_argument("--marts", required=True)
    st = sub.add_parser("stream", help="keep a mart current from a folder of arriving event files")
    st.add_argument("--source", required=True, help="folder (or glob) where parquet event files land")
    st.add_argument("--mart", required=True, choices=("daily_overview", "category_sales", "item_sales", "retention"))
    st.add_argument("--work", required=True, help="folder for the mart's state, output and checkpoint")
    st.add_argument("--items", help="raw folder holding the catalogue (sales marts)")
    st.add_argument("--files-per-batch", type=int, default=None)
    st.add_argument("--once", action="store_true", help="process what is there now, then stop")
    demo = sub.add_parser("demo", help="generate a synthetic log, build the marts and print the report")
    demo.add_argument("--work", required=True)
    demo.add_argument("--profile", choices=("small", "default"), default="default")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"shoplens-{args.command}").getOrCreate()
    if args.command == "etl":
        out = jobs.run_etl(spark, args.raw, args.out, args.format)
    elif args.command == "etl-csv":
        out = jobs.run_etl_csv_native(spark, args.raw, args.out)
    elif args.command == "export-bom":
        out = jobs.export_marts_csv_bom(spark, args.raw, args.out)
    elif args.command == "catalog":
        out = jobs.publish_marts_catalog(spark, args.raw, args.database)
    elif args.command == "stream":
        items = raw.load_items(spark, args.items) if args.items else None
        if args.mart in ("category_sales", "item_sales") and items is None:
            raise SystemExit("--items is required for the sales marts")
        mart = stream_marts.stream_marts(items)[args.mart]
        events = source.event_stream(spark, args.source, args.files_per_batch)
        query = stream_marts.start_stream_mart(spark, events, mart, args.work, f"{args.work.rstrip('/')}/checkpoint",
                                               available_now=args.once)
        query.awaitTermination()
        stream_marts.read_stream_mart(spark, mart, args.work).show(truncate=False)
        return 0
    elif args.command == "refresh":
        out = jobs.refresh_after_late_delivery(
            spark, args.store, raw.load_late_events(spark, args.late), raw.load_items(spark, args.late),
            args.out, args.delivery,
        )
    else:
        tables = (synth.run_pipeline(spark, args.work, args.profile) if args.command == "demo"
                  else jobs.report_tables(spark, args.marts))
        for name, table in tables.items():
            print(f"== {name}")
            table.show(truncate=False)
        return 0
    out.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
