"""Test that query results are unchanged when shuffle output is lost mid-job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from kerbside.llm import queries
from kerbside.llm.batches import BATCH_SCALE_KEY


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Mark the only worker as lost once per job. Yield the retried stage ids, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stage_ids_by_job = {}
    retried_stage_ids = set()
    stop_event = threading.Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            for job_id in set(tracker.getActiveJobsIds()) - stage_ids_by_job.keys():
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                stage_ids_by_job[job_id] = list(tracker.getJobInfo(job_id).stageIds)

    thread = threading.Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield retried_stage_ids
    finally:
        stop_event.set()
        thread.join()
    stages = (
        tracker.getStageInfo(stage_id)
        for ids in stage_ids_by_job.values()
        for stage_id in ids
    )
    retried_stage_ids.update(
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.similar_documents,
        queries.repeated_strings,
        queries.packed_tokens,
        queries.document_scores,
    ],
)
def test_results_are_unchanged_after_worker_loss(
    spark, sample_dir, in_small_portions, query
):
    spark.conf.set(BATCH_SCALE_KEY, "0.05")
    # Use more tasks than cores so that some finish before the worker loss and others start after.
    spark.conf.set(
        "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism + 2)
    )
    expected = sorted(query(spark, sample_dir).collect())
    with losing_shuffle_output(spark) as retried_stage_ids:
        actual = sorted(query(spark, sample_dir).collect())
    assert retried_stage_ids
    assert list(map(list, actual)) == [
        [
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        ]
        for row in expected
    ]
