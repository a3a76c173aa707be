"""Every job that carries result SQL must return the same rows as that SQL."""

import importlib
import pkgutil

import pytest

import larder.plans
from tests.compare import assert_same, duckdb_result


def _pairs():
    out = []
    for info in pkgutil.iter_modules(larder.plans.__path__):
        mod = importlib.import_module(f"larder.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.endswith("_CTE_SQL"):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_result_sql(spark, root, job, sql):
    assert_same(job(spark, root), duckdb_result(root, sql))
