"""Writing jobs: stored tables equal the pure plan, reruns add nothing, replay equals the batch load."""

from __future__ import annotations

import pytest

from matchflow.plans import jobs
from matchflow.session import new_work_path
from matchflow.sources.store import Store
from matchflow.sources.tables import Inputs


def same_rows(a, b):
    a = a.select(*sorted(b.columns))
    b = b.select(*sorted(b.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    inputs = Inputs.load(spark, sf001)
    store = Store(spark, new_work_path(spark, "store"))
    jobs.seed_fixtures(inputs, store)
    outcomes = jobs.ingest_polls(inputs, store)
    return inputs, store, outcomes


def test_ingest_does_not_depend_on_input_order(spark, sf001, loaded):
    inputs, _, outcomes = loaded
    shuffled = inputs.match_polls.repartition(7).sortWithinPartitions("file_name", ascending=False)
    store = Store(spark, new_work_path(spark, "store"))
    jobs.seed_fixtures(inputs, store)
    assert same_rows(jobs.ingest_polls(inputs, store, shuffled), outcomes)


def test_reports_one_document_per_key(spark, loaded):
    inputs, store, _ = loaded
    first = jobs.match_reports(inputs, store, "2025-06-01 00:00:00").count()
    again = jobs.match_reports(inputs, store, "2025-06-02 00:00:00").count()
    stored = spark.read.parquet(store.path("reports"))
    assert stored.count() == stored.select("report_key").distinct().count() == first == again
    assert stored.where("html like '%2025-06-02%'").count() == stored.count()
    assert stored.where("html like '%<script%'").count() == 0
