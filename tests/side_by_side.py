"""Run parametrized test cases concurrently, since Spark jobs on small data spend more time waiting than computing."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

_THREADS = 7


@contextmanager
def started_cases(request, run: Callable) -> Iterator[dict[str, Future]]:
    """Submit ``run`` with the parameters of each selected test using the requesting fixture; yield futures by test name."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_THREADS)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
