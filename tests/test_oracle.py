"""Each job against its independent DuckDB statement, on clean and on dirty tables."""

import pytest

from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir
from voltfleet.plans import jobs
from voltfleet.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_oracle(spark, name, scale):
    root = data_dir(scale)
    result = getattr(jobs, f"{name}_job")(spark, root)
    cols, rows = duck_rows(root, ORACLE_SQL[name])
    assert_same_rows(result, cols, rows)
