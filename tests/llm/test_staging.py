"""Tests for staging tables and the choice between broadcast and shuffle joins."""

from pathlib import Path

from beatledger.llm import staging
from beatledger.sources.scratch import CHECKPOINT_SETTING
from tests.comparison import local_path


def test_staged_tables_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with staging.staging(spark) as store:
        files = [local_path(file) for file in store(spark.range(10)).inputFiles()]
        assert all(
            file.exists()
            and file.is_relative_to(Path(spark.conf.get(CHECKPOINT_SETTING)))
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_table_above_row_limit_is_not_broadcast(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for num_rows, expect_broadcast in (
        (staging.MAX_BROADCAST_ROWS, True),
        (staging.MAX_BROADCAST_ROWS + 1, False),
    ):
        spark.range(10).join(
            staging.broadcast_if_small(spark.range(num_rows), num_rows), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
