"""Every job accepts tables that have their declared columns but no rows."""

import tempfile

import pytest

from voltfleet import schemas
from voltfleet.plans import jobs

JOBS = sorted(n for n in dir(jobs) if n.endswith("_job"))


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="voltfleet-empty-")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_root, name):
    # the sensors are the table's columns, whatever its rows
    assert getattr(jobs, name)(spark, empty_root).count() == (5 if name == "sensor_label_job" else 0)
