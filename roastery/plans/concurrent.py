"""Submit independent per-table Spark jobs at the same time.

The tables of one stage (four raw tables, four models, six marts) do not
depend on each other. Submitting their jobs from a few driver threads lets
the cluster's task slots work on all of them at once, so the small
dimension writes no longer wait behind the fact table. Results come back in
input order, and the first failure is raised: nothing is swallowed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Upper bound on concurrently submitted jobs per stage.
MAX_CONCURRENT_JOBS = 8


def run_all(jobs: dict[str, Callable[[], T]],
            max_workers: int | None = None) -> list[tuple[str, T]]:
    """Run every job (a callable that triggers Spark actions) concurrently."""
    if not jobs:
        return []
    workers = min(max_workers or MAX_CONCURRENT_JOBS, len(jobs))
    with ThreadPoolExecutor(max_workers=workers, thread_name_prefix="roastery-job") as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return [(name, futures[name].result()) for name in jobs]
