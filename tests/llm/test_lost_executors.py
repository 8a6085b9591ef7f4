"""Tests that results are unchanged when shuffle output is lost mid-job."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from tests.support import to_sorted_tuples
from wardlens.llm import queries


@contextmanager
def failing_machine(spark):
    """Repeatedly notify the scheduler that the worker holding all shuffle output was lost.

    Each job is disrupted at most once to avoid exhausting retries. Yields the affected job IDs.
    """
    sc = spark.sparkContext._jsc.sc()
    affected_jobs = set()
    stop = threading.Event()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_failures():
        while not stop.wait(0.02):
            active_jobs = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if active_jobs and not active_jobs & affected_jobs:
                scheduler.workerRemoved("worker", host, "lost for the test")
                affected_jobs.update(active_jobs)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield affected_jobs
    finally:
        stop.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_shards,
        queries.exact_duplicates,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.source_mix,
    ],
)
def test_query_results_are_unchanged_after_shuffle_recomputation(
    spark, small_dir, query
):
    with failing_machine(spark) as affected_jobs:
        actual = to_sorted_tuples(query(spark, small_dir))
    assert affected_jobs and actual == to_sorted_tuples(query(spark, small_dir))


def test_pipeline_does_not_drop_or_duplicate_documents_after_worker_loss(
    spark, small_dir
):
    with failing_machine(spark) as affected_jobs:
        actual = to_sorted_tuples(corpus_pipeline.run(spark, small_dir).drop("start"))
    assert affected_jobs and actual == to_sorted_tuples(
        corpus_pipeline.run(spark, small_dir).drop("start")
    )
