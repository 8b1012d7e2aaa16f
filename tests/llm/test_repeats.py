from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlab.llm import repeats
from rosterlab.llm.runtime import prepare_executors


@pytest.mark.parametrize(
    "expected_records", [0, 10**10], ids=["direct", "through ranges"]
)
def test_returns_exactly_the_records_with_duplicate_keys(spark, expected_records):
    df = (
        prepare_executors(spark)
        .range(600)
        .selectExpr("IF(id % 3 = 0, -1, id % 500) AS key", "id")
    )
    key_counts = Counter(row.key for row in df.collect())
    duplicates = repeats.find_duplicate_records(
        df, lambda batch: [batch], "key LONG, id LONG", expected_records
    )
    assert sorted(duplicates.collect()) == sorted(
        row for row in df.collect() if key_counts[row.key] > 1
    )


def test_hot_key_does_not_skew_buckets():
    keys = np.where(np.arange(30_000) % 3, np.arange(30_000), 0)
    _, buckets = repeats._assign_buckets(pa.record_batch({"key": keys}), 30)
    assert np.bincount(buckets).max() < 1200
