from pathlib import Path

import pytest

from macropanel.llm.workspace import Workspace


def get_input_files(df):
    return [Path.from_uri(uri) for uri in df.inputFiles()]


def test_replaced_table_is_deleted_immediately_and_only_kept_table_survives_cleanup(
    spark,
):
    with Workspace(spark) as workspace:
        original_df = workspace.store(spark.range(5))
        replacement_df = workspace.store(
            original_df.filter("id > 0"), replacing=original_df
        )
        assert not any(file.exists() for file in get_input_files(original_df))
        retained_df = workspace.keep(replacement_df)
    assert not any(file.exists() for file in get_input_files(replacement_df))
    assert retained_df.count() == 4


def test_external_table_cannot_be_replaced(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    with pytest.raises(KeyError), Workspace(spark) as workspace:
        workspace.store(external_df, replacing=external_df)
    assert external_df.count() == 5
