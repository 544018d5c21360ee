from __future__ import annotations

from reviewlake.llm.__main__ import main
from tests.llm import corpus


def test_writes_report_as_parquet(spark, tiny_dir, tmp_path):
    main(["document_secrets", tiny_dir, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        corpus.read_rows(tiny_dir)
    )
