"""Tests that results stay correct when shuffle output is lost, as on executor failure."""

import pytest

from steelyard.plans import get_named_queries, load_reference_sql
from tests.comparing import assert_matches_sql
from tests.interruptions import losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["carcass_weight_at_export", "tare_trailing_deviation"]
)
def test_recomputed_stages_give_the_same_result(spark, data_dir, name):
    query = get_named_queries()[name]
    folder = str(data_dir / "sf0.01")
    with losing_shuffle_output(spark):
        assert_matches_sql(query(spark, folder), folder, load_reference_sql(query))
