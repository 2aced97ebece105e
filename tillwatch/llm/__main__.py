"""Run a corpus report on a data directory and write the result to a new Parquet directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillwatch.llm import queries
from tillwatch.session import build_session

REPORTS = (
    queries.simhash_near_dedup,
    queries.line_dedup,
    queries.paragraph_dedup,
    queries.suffix_array_dedup,
    queries.quality_rules,
    queries.quality_classifier,
    queries.language_id,
    queries.decontamination,
    queries.source_mixing,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected report."""
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(title="reports", metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument("data_dir", help="the folder with documents.parquet")
        subparser.add_argument("save", help="the folder for the report")
        if report is queries.token_files:
            subparser.add_argument(
                "--output-dir", required=True, help="the folder for the token files"
            )
            subparser.add_argument(
                "--tokenizer-dir",
                help="the folder with the tokenizer; default: $TOKENIZER_DIR",
            )
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    report_path = options.pop("save")
    report(build_session(), **options).write.parquet(report_path)


if __name__ == "__main__":
    main()
