import math
import random
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterlab.llm import definitions, impact_search, queries
from rosterlab.llm.impact_search import build_index, quantize_embeddings, search
from tests.llm.corpora import assert_equals_sql


def embeddings(spark, rows):
    table = pa.table(
        {
            "vec_id": pa.array([row[0] for row in rows], pa.int64()),
            "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "1 AS vector", "2 AS shard", "3 AS x"
    )


def brute_force_top_k(rows, k, every=1):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    hits = []
    for query_id, query in (item for item in vectors.items() if item[0] % every == 0):
        scores = (
            (-sum(map(mul, query, v)), i) for i, v in vectors.items() if i != query_id
        )
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(hits)


def search_top_k(spark, rows, k, shard_size=4096, every=1):
    vectors = quantize_embeddings(embeddings(spark, rows))
    query_vectors = vectors.filter(f"vec_id % {every} = 0")
    hits = search(build_index(vectors, shard_size), query_vectors, k, block_size=40)
    return sorted(map(tuple, hits.collect()))


@pytest.mark.parametrize("shard_size", [4096, 90])
def test_search_matches_brute_force_on_edge_case_vectors(spark, shard_size):
    rng = random.Random(0)

    def random_vector(n, scale=0.2):
        return [rng.gauss(0, scale) for _ in range(n)]

    vectors = [random_vector(12) for _ in range(250)] + [random_vector(12)] * 120
    vectors += [random_vector(12, 0.004) for _ in range(20)] + [
        random_vector(12, 1e5),
        random_vector(12, 1e6),
    ]
    vectors += [[], [0.0] * 12, random_vector(3), random_vector(20)]
    rows = list(enumerate(vectors, -7))
    invalid_vectors = [None, [None] * 12, [math.nan], [math.inf], [-math.inf]]
    ignored_rows = [
        *enumerate(invalid_vectors, 1000),
        (None, random_vector(12)),
        rows[0],
    ]

    assert search_top_k(spark, rows + ignored_rows, 5, shard_size) == brute_force_top_k(
        rows, 5
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_vectors_than_k(spark, n_rows):
    rows = [(0, [0.0]), (1, [-1.0]), (2, [0.5])][:n_rows]
    assert search_top_k(spark, rows, 5) == brute_force_top_k(rows, 5)


def test_search_includes_large_norm_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [0.5, 0.0])]
    assert search_top_k(spark, rows, 5, every=50) == [
        (0, 1, 1, 1_310_720_000_000),
        (0, 2, 2, 32_768),
    ]


@pytest.mark.parametrize("shard_size", [4096, 2])
def test_handles_huge_components_that_cancel_or_score_outside_top_k(spark, shard_size):
    huge_vectors = [
        [1e30, -1e30, 9.0],
        [-1e300, 1e300, 3.0],
        [-1e300, 0.0],
        [0.0, 0.0, 1e13, 1e200],
    ]
    rows = list(
        enumerate([[1.0, 1.0, 1.0], *huge_vectors, *([n / 7, 1.0] for n in range(40))])
    )
    assert search_top_k(spark, rows, 5, shard_size, every=50) == brute_force_top_k(
        rows, 5, every=50
    )


def test_raises_when_top_score_overflows_long(spark):
    with pytest.raises(Exception, match="the score of 0 and 1 overflows"):
        search_top_k(spark, [(0, [1.0]), (1, [1e30]), (2, [0.5])], 1, every=50)


def test_query_blocks_are_replicated_once_per_shard_group(spark):
    index = spark.range(1600).toDF("shard")
    query_vectors = spark.range(3000).selectExpr("id AS vec_id", "array(1D) AS vector")
    shards, blocks = impact_search._build_tiles(
        index, query_vectors, block_size=1000, group_size=16
    )
    assert (shards.count(), blocks.count()) == (1600 * 3, 100 * 3)


def test_score_bounds_and_running_threshold_reduce_rescoring(spark, monkeypatch):
    rows = list(
        enumerate(np.random.default_rng(0).normal(0, 0.125, (8000, 64)).tolist())
    )
    index = build_index(quantize_embeddings(embeddings(spark, rows)), 2000).toArrow()
    query_vectors = impact_search._Vectors(index["members"][0].values[:20])
    original_products = query_vectors.products
    rescored = []
    monkeypatch.setattr(
        query_vectors,
        "products",
        lambda *args: rescored[-1].extend(args[0]) or original_products(*args),
    )

    top_k_search = impact_search._TopKSearch(query_vectors, 5)
    for shard_idx in range(len(index)):
        rescored.append([])
        top_k_search.read(impact_search._Shard(index.slice(shard_idx, 1)))

    assert len(top_k_search.hits()) == 100
    assert len(rescored[-1]) < len(rescored[0]) < 0.05 * 20 * 2000


def test_sample_embeddings_match_sql_and_brute_force(spark, data_dir):
    result = queries.nearest_vectors(spark, data_dir)
    assert_equals_sql(result, definitions.NEAREST_VECTORS, data_dir)
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_top_k(zip(table["vec_id"], table["embedding"]), 5, every=50)
    assert sorted(map(tuple, result.collect())) == expected
