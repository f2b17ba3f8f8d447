"""Command line: run the Silver build, the Gold publish or the full refresh.

    spark-submit --py-files procura.zip procura/__main__.py full-refresh --input DIR --output DIR
    python -m procura silver --input DIR --output DIR [--literal] [--require-columns]
    python -m procura silver --input DIR --workbooks DIR --output DIR
    python -m procura gold --output DIR [--fact-partition-by date_id]

``--input`` holds the ``purchase_orders`` and ``name_aliases`` Parquet
tables; ``--output`` is the root of the Silver and Gold folders. With
``--workbooks`` the orders come from the ``.xlsx`` files in that folder
instead. ``--require-columns`` stops the load when the header of any upload
in the ``upload_files`` table lacks a purchase-order column. Row counts
of every written table are printed as ``table<TAB>rows`` lines; a failed
gate exits with status 2 and leaves Gold unchanged.
"""

from __future__ import annotations

import argparse
import sys

from procura.operators.checks import GateError
from procura.operators.headers import MissingColumnsError, assert_uploads_complete
from procura.plans.refresh import full_refresh, publish_gold
from procura.plans.silver import write_silver, write_silver_from_workbooks
from procura.session import get_session
from procura.sources.tables import read_inputs, read_name_aliases, read_upload_files, table_path
from procura.sources.workbooks import read_workbooks


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="procura", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["silver", "gold", "full-refresh"])
    parser.add_argument("--input", help="folder with purchase_orders.parquet and name_aliases.parquet")
    parser.add_argument("--output", required=True, help="root folder of the Silver and Gold tables")
    parser.add_argument("--workbooks", help="folder of .xlsx files to build Silver from (silver only)")
    parser.add_argument("--require-columns", action="store_true", help="fail when an upload's header lacks a required column")
    parser.add_argument("--literal", action="store_true", help="clean exactly as the original job did")
    parser.add_argument("--fact-partition-by", action="append", default=[], help="partition column of the fact")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command in ("silver", "full-refresh") and not args.input:
        print("--input is required for this command", file=sys.stderr)
        return 1
    if args.workbooks and (args.command != "silver" or args.require_columns):
        print("--workbooks goes with the silver command and without --require-columns", file=sys.stderr)
        return 1
    spark = get_session(master=args.master)
    try:
        if args.command == "gold":
            counts = publish_gold(spark, args.output, args.fact_partition_by).row_counts
        elif args.workbooks:
            aliases = read_name_aliases(spark, table_path(args.input, "name_aliases"))
            run = write_silver_from_workbooks(read_workbooks(spark, args.workbooks), aliases, args.output, literal=args.literal)
            counts = {"silver": run.rows_after, "silver_rows_removed": run.rows_removed}
        else:
            if args.require_columns:
                assert_uploads_complete(read_upload_files(spark, table_path(args.input, "upload_files")))
            raw, aliases = read_inputs(spark, args.input)
            if args.command == "silver":
                run = write_silver(raw, aliases, args.output, literal=args.literal)
                counts = {"silver": run.rows_after, "silver_rows_removed": run.rows_removed}
            else:
                counts = full_refresh(spark, raw, aliases, args.output, args.literal, args.fact_partition_by).row_counts
    except (GateError, MissingColumnsError) as failure:
        print(f"gate failed: {failure}", file=sys.stderr)
        return 2
    for table, rows in counts.items():
        print(f"{table}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
