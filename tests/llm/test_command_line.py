"""Tests for running a job by name from the command line."""

from windvane.llm.__main__ import main
from windvane.llm.jobs import TOKEN_FOLDER_CONF_KEY
from windvane.llm.token_files import read_tokens


def test_writes_token_files_to_configured_folder(spark, settings, small, tmp_path):
    with settings({TOKEN_FOLDER_CONF_KEY: f"{tmp_path}/tokens"}):
        main(["packed_tokens", str(small), f"{tmp_path}/audit"])
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert audit_df.count() == read_tokens(spark, f"{tmp_path}/tokens").count() == 200
