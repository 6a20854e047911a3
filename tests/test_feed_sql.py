"""Feed decoding, validation, landing and live windows against their DuckDB statements."""

import pytest

from marketlens import jobs
from marketlens.streaming import feed
from tests.compare import assert_same
from tests.conftest import data_root, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_validation_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same(jobs.feed_message_validation(spark, root), duck(root), feed.FEED_MESSAGE_VALIDATION_SQL, ["topic"])
