"""Test the page and file queries against a serial reference implementation on real, edge-case and empty tables."""

import pytest

from tests.serial import SerialReference
from tests.support import assert_same_rows
from triplake.queries import links, streams

QUERIES = [
    links.page_links,
    links.period_links,
    links.parquet_file_links,
    links.published_month_gaps,
    streams.stream_link_discovery,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_serial_reference(result_of, data_dir, query):
    assert_same_rows(
        result_of(query, data_dir), getattr(SerialReference(data_dir), query.__name__)()
    )
