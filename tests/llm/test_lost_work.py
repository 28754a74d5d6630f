"""Operators that shuffle return the same rows when stages are recomputed."""

import pytest

from steelyard.llm import queries
from tests.comparing import collect_sorted_rows
from tests.interruptions import losing_shuffle_output

SHUFFLE_QUERIES = [
    queries.nearest_embeddings,
    queries.near_duplicates,
    queries.packed_pieces,
    queries.source_mix,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_recomputed_stages_give_the_same_result(spark, data_dir, query):
    folder = str(data_dir / "sf0.01")
    expected = collect_sorted_rows(query(spark, folder))
    with losing_shuffle_output(spark, times=16, every_seconds=0.5):
        assert collect_sorted_rows(query(spark, folder)) == expected
