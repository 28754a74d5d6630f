"""Test collision-counting LSH search against brute-force nearest neighbours."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from steelyard.llm import queries
from steelyard.llm.neighbours import LSHConfig, find_nearest_neighbours
from steelyard.llm.sorted_arrays import SortedArrays
from tests.comparing import collect_sorted_rows


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(
        ["score", "rank", "shard", "block", "length"], lit("x")
    )
    return spark.createDataFrame(table).withColumns(extra_columns)


def compute_recall(
    neighbours: list[tuple], embeddings: np.ndarray, query_stride: int
) -> float:
    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    assert all(
        abs(score - cosines[query, vector]) < 1e-12
        for query, _, vector, score in neighbours
    )
    np.fill_diagonal(cosines, -2)
    expected = {
        (q, v)
        for q in range(0, len(embeddings), query_stride)
        for v in np.argsort(-cosines[q])[:5]
    }
    assert len(neighbours) == len(expected)
    return len(expected & {(row[0], row[2]) for row in neighbours}) / len(expected)


def test_recall_on_embeddings_table(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    neighbours = collect_sorted_rows(
        queries.nearest_embeddings(spark, str(data_dir / "sf0.1"))
    )
    assert (
        compute_recall(neighbours, np.array(table["embedding"].to_pylist()), 50) >= 0.95
    )


@pytest.mark.parametrize("length", [3, 300])
def test_recall_on_clustered_vectors_across_shards_and_blocks(spark, length):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(20, length)).repeat(60, 0) + rng.normal(
        0, 0.3, (1200, length)
    )
    df = vectors(spark, enumerate(embeddings.tolist()))
    config = LSHConfig(shard_rows=400, block_rows=40)
    neighbours = find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 5, config)
    assert compute_recall(collect_sorted_rows(neighbours), embeddings, 10) >= 0.95


@pytest.mark.parametrize("spreads", [(0.05, 2.0), (2.0, 0.05)])
def test_recall_when_first_queries_are_unrepresentative(spark, spreads):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(1200, 32)) * np.repeat(spreads, 600)[:, None]
    embeddings = rng.normal(size=(20, 32)).repeat(60, 0) + noise
    df = vectors(spark, enumerate(embeddings.tolist()))
    neighbours = find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"))
    assert compute_recall(collect_sorted_rows(neighbours), embeddings, 10) >= 0.95


@pytest.mark.parametrize("projections", [1, 2, 3, 7, 192, 256, 300])
@pytest.mark.parametrize("size", [1, 64, 333])
def test_collision_counts_match_brute_force_and_paging_never_undercounts(
    projections, size
):
    rng = np.random.default_rng(0)
    projected, centres = (rng.integers(20, size=(projections, n)) for n in (size, 70))
    radii = np.arange(70) % 21
    distances = np.abs(projected[:, None, :] - centres[:, :, None])
    expected = (distances <= radii[:, None]).sum(axis=0)

    def count_collisions(pages: int) -> np.ndarray:
        return np.array(list(SortedArrays(projected, pages).collisions(centres, radii)))

    assert (count_collisions(pages=size) == expected).all()
    assert (count_collisions(pages=8) >= expected).all()


def test_ties_are_broken_by_smallest_id(spark):
    df = vectors(spark, [(n, [0.1, 0.7, -0.3]) for n in range(900)])
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id = 2"), 3, LSHConfig(shard_rows=200)
    )
    assert [row[:3] for row in collect_sorted_rows(neighbours)] == [
        (2, 1, 0),
        (2, 2, 1),
        (2, 3, 3),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [(0, [1, 0]), (0, [1, 0]), (1, [-1e300, 0]), (2, [0, 1e-300]), (2, [5, 5])]
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1, 0, 0]]
    df = vectors(spark, [*valid, (None, [1, 0]), *enumerate(invalid, 10)])
    neighbours = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert collect_sorted_rows(neighbours) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_empty_tables(spark):
    empty_df = vectors(spark, [])
    one_row_df = vectors(spark, [(0, [1])])
    assert (
        collect_sorted_rows(find_nearest_neighbours(empty_df, one_row_df))
        == collect_sorted_rows(find_nearest_neighbours(one_row_df, empty_df))
        == []
    )
