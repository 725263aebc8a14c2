"""Run parametrized test cases concurrently, since a small job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def run_cases_concurrently(
    request, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each selected test case and yield the futures keyed by test name.

    Use with ``yield from`` in a module-scoped fixture. Covers the module's tests that use it.
    """
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(check, **item.callspec.params)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)
