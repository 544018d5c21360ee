"""Run a corpus report on a folder of Parquet tables, and write its result as a new table."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from reviewlake.llm import (
    language,
    mixing,
    near_duplicates,
    ngram_model,
    packing,
    personal_data,
    quality,
    search,
    secrets,
    urls,
)
from reviewlake.scratch import released_afterwards
from reviewlake.session import create_session

REPORTS = (
    urls.page_verdicts,
    language.document_languages,
    quality.document_quality,
    ngram_model.document_likelihoods,
    near_duplicates.duplicate_components,
    personal_data.document_personal_data,
    secrets.document_secrets,
    mixing.source_mix,
    packing.packed_pieces,
    search.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report, then clean up its intermediate tables."""
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(prog="python -m reviewlake.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = create_session(args.master)
    with released_afterwards(spark):
        reports[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
