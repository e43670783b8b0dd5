"""Tests that jobs return complete results when a Python worker crashes mid-task."""

import os

import pyarrow as pa
from pyspark import TaskContext

from tests.support import assert_same_rows, run_sql, sample_dir
from tillhouse.operators.embeddings import DEFAULT_EMBEDDER, Embedder
from tillhouse.plans import retrieval, retrieval_sql


def crash_on_first_attempt(func, marker_path):
    """Wrap ``func`` to create a marker file and kill the worker process on each task's first attempt."""

    def wrapper(*args):
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            os._exit(1)
        return func(*args)

    return wrapper


def test_index_is_complete_after_each_write_task_crashes_once(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    marker_path = tmp_path / "died"
    embedder = Embedder(
        DEFAULT_EMBEDDER.dimensions,
        crash_on_first_attempt(DEFAULT_EMBEDDER.encode, marker_path),
    )
    index_df = retrieval.manual_chunk_index_build(spark, data_dir, embedder=embedder)
    assert marker_path.exists()
    assert_same_rows(
        index_df, run_sql(retrieval_sql.MANUAL_CHUNK_INDEX_BUILD, data_dir)
    )
