"""Test that every job with a ``*_SQL`` constant returns the same result as that reference query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from windowaudit import plans

FEEDS = ("small_feed", "odd_feed", "empty_feed")


def _discover_jobs_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, job in vars(module).items():
            if getattr(job, "__module__", None) == module.__name__ and hasattr(
                module, f"{name.upper()}_SQL"
            ):
                yield pytest.param(
                    (job, getattr(module, f"{name.upper()}_SQL")), id=name
                )


@pytest.fixture(scope="module", params=list(_discover_jobs_with_sql()))
def comparisons(spark, request):
    """Compare a job with its reference SQL on all feeds concurrently, since one small feed leaves most cores idle."""
    job, reference_sql = request.param

    def compare(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), data_dir, reference_sql)

    with ThreadPoolExecutor() as pool:
        return {
            feed: pool.submit(compare, request.getfixturevalue(feed)) for feed in FEEDS
        }


@pytest.mark.parametrize("feed", FEEDS)
def test_job_matches_reference_sql(comparisons, feed):
    comparisons[feed].result()
