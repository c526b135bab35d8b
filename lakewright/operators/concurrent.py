"""Run independent Spark actions concurrently.

A session accepts jobs from several threads; independent writes submitted
together keep the cluster busy while each job's stages start, instead of
leaving executors idle between many short jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_WORKERS = 4


def run_all(tasks: dict[str, Callable[[], object]], workers: int = DEFAULT_WORKERS) -> dict:
    """Run each callable and return its result by name; the first failure is
    raised after all submitted tasks finish."""
    if len(tasks) <= 1 or workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
