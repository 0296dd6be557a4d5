"""Each query with reference SQL returns exactly the SQL's rows."""

import os

import pytest

from staylens.plans import core, models, oracles, pipelines
from tests.compare import diff, duck, duck_rows, spark_rows

JOBS = {}
for module in (core, models, pipelines):
    for name in oracles.names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracles.names())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert name in JOBS, f"no job for {name}"
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duck_rows(duck(data_dir), oracles.sql(name))
    assert got == want, diff(got, want)
