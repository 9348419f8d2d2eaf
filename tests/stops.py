"""Fault injection helpers that simulate a job crash at a specific step."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from beatledger.sources.storage import StoragePath

_MESSAGE = "stopped by the test"


@contextmanager
def stop_before_publishing(part_of_path: str, after: int = 0):
    """Allow ``after`` commits to paths containing ``part_of_path``, fail the next, and assert the block raises."""
    original_rename = StoragePath.rename
    committed_paths = []

    def rename_or_fail(staging_path: StoragePath, target: StoragePath) -> None:
        if part_of_path in str(target):
            if len(committed_paths) >= after:
                raise RuntimeError(_MESSAGE)
            committed_paths.append(target)
        original_rename(staging_path, target)

    with mock.patch.object(StoragePath, "rename", rename_or_fail), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield


@contextmanager
def stop_after_calling(owner: type, method: str):
    """Inject a failure right after ``method`` completes, and assert the block raises."""
    original_method = getattr(owner, method)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError(_MESSAGE)

    with mock.patch.object(owner, method, call_then_fail), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield


@contextmanager
def stop_before_statement(start: str):
    """Inject a failure before a SQL statement with the prefix ``start`` runs, and assert the block raises."""
    original_sql = SparkSession.sql

    def run_or_fail(spark: SparkSession, statement: str, *args, **kwargs):
        if statement.startswith(start):
            raise RuntimeError(_MESSAGE)
        return original_sql(spark, statement, *args, **kwargs)

    with mock.patch.object(SparkSession, "sql", run_or_fail), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield
