"""Fault injection helpers that fail a job or its tasks at critical points."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePath

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plyworks.sources import files


@contextmanager
def _inject_publish_failure(folder_name: str, after_marker: bool) -> Iterator[None]:
    original_create_marker = files.create_marker

    def create_marker_with_failure(spark, path: str) -> None:
        is_target = (
            folder_name == PurePath(path.replace("/_changes/", "/")).parents[1].name
        )
        if after_marker or not is_target:
            original_create_marker(spark, path)
        if is_target:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(files, "create_marker", create_marker_with_failure)
        yield


def stopped_before_publishing(folder_name: str):
    """Inject and expect a failure between writing and publishing a folder's next version."""
    return _inject_publish_failure(folder_name, after_marker=False)


def stopped_after_publishing(folder_name: str):
    """Inject and expect a failure immediately after a folder's next version is published."""
    return _inject_publish_failure(folder_name, after_marker=True)


def fail_each_task_once(df: DataFrame) -> DataFrame:
    """Pass rows through, failing each task's first attempt after its last row to force a retry."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)
