"""Command-line entry point: run one batch job from an input folder to an output folder.

    python -m quarry <job> --input <folder of raw tables> --output <folder> [--master local[8]]

The input folder holds the raw tables as ``<name>.parquet``; the output
folder must not exist yet (jobs never overwrite results of an earlier run).
``spark-submit`` works the same way with ``quarry/__main__.py`` as the
application.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import access, clickstream, friends, orders, text, traffic
from quarry.session import build_session


def _hits_by_region(spark: SparkSession, source: str, output: str) -> DataFrame:
    from quarry.sources.jdbc import embedded_url

    return access.run_hits_by_region(spark, source, embedded_url(output))


JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "clean_web_log": access.run_clean_web_log,
    "page_counts": access.run_page_counts,
    "top_pages": access.run_top_pages,
    "hits_by_region": _hits_by_region,
    "top_items_by_subject": access.run_top_items_by_subject,
    "access_log_etl": lambda s, i, o: access.load_access_day(s, i, f"{o}/requests", f"{o}/quarantine"),
    "parse_actions": clickstream.load_actions,
    "hot_categories": clickstream.run_hot_categories,
    "hot_category_sessions": clickstream.run_hot_category_sessions,
    "page_conversion": clickstream.run_page_conversion,
    "word_count": text.run_word_count,
    "term_doc_counts": text.run_term_doc_counts,
    "inverted_index": text.run_inverted_index,
    "common_friends": friends.run_common_friends,
    "validate_phones": traffic.run_validate_phones,
    "flow_totals": traffic.run_flow_totals,
    "flow_ranking": traffic.run_flow_ranking,
    "flow_totals_by_prefix": traffic.run_flow_totals_by_prefix,
    "flow_ranking_by_prefix": traffic.run_flow_ranking_by_prefix,
    "traffic_etl": traffic.load_traffic_day,
    "parse_order_lines": orders.load_order_lines,
    "enrich_order_lines": orders.run_enrich_order_lines,
    "top_order_lines": orders.run_top_order_lines,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description="Run one batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="new folder for the job's output")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"quarry-{args.job}")
    result = JOBS[args.job](spark, args.input, args.output)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
