"""Series, text, click-log, request and streaming jobs against their reference SQL at sf0.01."""

import pytest

from churnkit.plans import (
    request_jobs,
    request_sql,
)
from tests.helpers import assert_same_rows


def test_batch_hourly_counts_match_sql(spark, sf001):
    df = request_jobs.hourly_request_counts(spark, sf001)
    assert assert_same_rows(df, sf001, request_sql.STREAM_HOURLY_REQUEST_COUNTS_SQL,
                            ["hour_start"]) > 0
