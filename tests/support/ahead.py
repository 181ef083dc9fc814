"""Run a parametrized test's jobs concurrently. Jobs on small lakes mostly wait, so this is much faster."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def run_ahead(request, action):
    """Submit `action(name)` for each selected test using the requesting fixture, and yield the futures by `name`."""
    fixture_name = request.fixturename
    fixture_param = getattr(request, "param", None)
    cases = [
        item.callspec.params
        for item in request.session.items
        if fixture_name in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {
            case["name"]: pool.submit(action, case["name"])
            for case in cases
            if case.get(fixture_name) == fixture_param
        }
    finally:
        pool.shutdown(cancel_futures=True)
