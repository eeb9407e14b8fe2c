"""Apply one corpus operator to a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.llm.decontamination import decontamination
from tillstream.llm.jaccard_join import jaccard_join
from tillstream.llm.line_dedup import line_dedup
from tillstream.llm.lm_scoring import lm_scoring
from tillstream.llm.quality_rules import quality_rules
from tillstream.llm.source_mixing import source_mixing
from tillstream.llm.substring_dedup import substring_dedup
from tillstream.llm.suffix_dedup import suffix_dedup
from tillstream.llm.toxicity import toxicity
from tillstream.llm.url_filter import url_filter
from tillstream.session import build_session

REPORTS = (
    url_filter,
    quality_rules,
    line_dedup,
    substring_dedup,
    suffix_dedup,
    jaccard_join,
    decontamination,
    lm_scoring,
    toxicity,
    source_mixing,
)


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="tillstream.llm",
        description=__doc__,
        epilog="\n".join(
            f"  {name}\n      {report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=reports, metavar="REPORT")
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with documents.parquet and its side tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write Parquet files to"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tillstream {args.report}"
    )
    reports[args.report](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
