"""Tests for the command-line interface of the corpus jobs."""

import pytest

from flightmart.llm.__main__ import JOBS, main
from flightmart.llm.token_shards import TokenShards
from tests.builders import values
from tests.llm.corpus import documents


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_table_and_files_to_output_dir(spark, tmp_path):
    documents(spark, (2, "two words"), (1, None)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        ["token_shard_digests", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    digests = spark.read.parquet(f"{tmp_path}/out/token_shard_digests")
    assert sorted(values(digests, "doc_id", "start", "n_tokens")) == [
        (1, 0, 1),
        (2, 1, 3),
    ]
    assert values(
        TokenShards(spark, f"{tmp_path}/out/tokens").count([2]), "occurrences"
    ) == [2]
