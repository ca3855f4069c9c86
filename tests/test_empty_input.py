"""Test that jobs with data-dependent logic handle empty input."""

import pytest

from pulsefold.jobs import JOBS, TOPICS

EXTRA_JOBS = (
    "write_documents",
    "publish_minute_table",
    "linked_identities",
    "stream_silent_watches",
)


@pytest.mark.parametrize(
    "name", [*(job.__name__ for job in TOPICS["models"]), *EXTRA_JOBS]
)
def test_empty_input_returns_no_rows(spark, tables, name):
    assert JOBS[name](spark, tables()).collect() == []
