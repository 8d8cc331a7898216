"""Command line: run a job over a data folder and write its result.

    spark-submit --py-files staylens.zip staylens/__main__.py keywords DATA OUT --listing 1144813
    python -m staylens keywords DATA OUT --neighbourhood "Quarry Terrace"
    python -m staylens alternatives DATA OUT 1144813 2026-07-08 10 5 10
    python -m staylens assign DATA OUT
    python -m staylens requests DATA OUT
    python -m staylens import DATA --listings listings.tsv --calendar calendar.tsv --shapes areas.geojson

Outputs go to OUT (which must not exist yet): one tab-separated file for
keywords and alternatives, tab-separated parts for assignments, a Parquet
table for the request queue. ``import`` writes text exports and GeoJSON shapes
as the tables in DATA that the other jobs read.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from staylens.plans import alternatives, imports, keywords, neighbourhoods


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="staylens")
    sub = parser.add_subparsers(dest="job", required=True)

    kw = sub.add_parser("keywords", help="top terms of one listing or neighbourhood")
    kw.add_argument("data")
    kw.add_argument("out")
    which = kw.add_mutually_exclusive_group(required=True)
    which.add_argument("--listing", type=int)
    which.add_argument("--neighbourhood")
    kw.add_argument("-k", type=int, default=keywords.DEFAULT_K)

    alt = sub.add_parser("alternatives", help="alternatives to a listing for one night")
    alt.add_argument("data")
    alt.add_argument("out")
    alt.add_argument("listing", type=int)
    alt.add_argument("night")
    alt.add_argument("percent", type=float)
    alt.add_argument("km", type=float)
    alt.add_argument("n", type=int)

    for name, text in (("assign", "place listings in neighbourhood shapes"), ("requests", "answer the request queue")):
        p = sub.add_parser(name, help=text)
        p.add_argument("data")
        p.add_argument("out")

    files = sub.add_parser("import", help="write exported text files as tables")
    files.add_argument("out", metavar="data")
    for name in ("listings", "calendar", "mapping", "labels", "shapes"):
        files.add_argument(f"--{name}", required=name == "listings")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"staylens {args.job}").getOrCreate()
    if args.job == "import":
        rows = imports.import_text_exports(spark, args.out, args.listings, args.calendar, args.mapping, args.labels)
        if args.shapes:
            imports.import_geojson_shapes(spark, args.out, args.shapes)
    elif args.job == "keywords" and args.listing is not None:
        rows = keywords.write_listing_keywords(spark, args.data, args.listing, args.k, output_path=args.out)
    elif args.job == "keywords":
        rows = keywords.write_neighbourhood_keywords(spark, args.data, args.neighbourhood, args.k, output_path=args.out)
    elif args.job == "alternatives":
        rows = alternatives.write_alternative_listings(
            spark, args.data, args.listing, args.night, args.percent, args.km, args.n, output_path=args.out
        )
    elif args.job == "assign":
        rows = neighbourhoods.write_assign_neighbourhoods(spark, args.data, output_path=args.out)
    else:
        rows = alternatives.write_alternatives_for_requests(spark, args.data, output_path=args.out)
    print(f"{rows.count()} rows written to {args.out}")


if __name__ == "__main__":
    main()
