"""Check jobs against hand-computed rows, to catch a misreading of the spec shared by a job and its reference SQL."""

from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.odd_graph import write_tables
from tests.support import rows
from tests.worked_examples import EXAMPLES
from triplemill.cli import JOBS

pytestmark = pytest.mark.usefixtures("scalable_plans")


def round_rows(records: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in records
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since a job on small tables spends most of its time waiting."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp(job), EXAMPLES[job].tables)
        for job in selected_jobs
    }
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(lambda job=job: rows(JOBS[job](spark, data_dirs[job])))
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_matches_hand_computed_rows(results, job):
    assert round_rows(results[job].result()) == round_rows(EXAMPLES[job].expected)
