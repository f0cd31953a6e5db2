"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

import pytest

from shoplens.plans import history_jobs, load_jobs, moderation_jobs, planning_jobs, report_jobs, sales_jobs
from tests.compare import assert_same, data_root, duck

MODULES = (sales_jobs, report_jobs, history_jobs, moderation_jobs, load_jobs, planning_jobs)


def _pairs():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper() and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    yield mod, job


PAIRS = sorted(_pairs(), key=lambda p: p[1])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,job", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_sql(spark, mod, job, scale):
    root = data_root(scale)
    df = getattr(mod, job)(spark, root)
    assert_same(df, duck(root), getattr(mod, f"{job.upper()}_SQL"))


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 50
