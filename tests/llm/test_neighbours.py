from itertools import product

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.support import add_conflicting_columns, read_input_rows
from tests.support import make_df, values
from tradelake.llm.hilbert import hilbert_keys
from tradelake.llm.neighbours import MIN_WINDOW, nearest_neighbours
from tradelake.llm.queries import neighbour_search
from tradelake.schemas import DOUBLE, LONG, schema

VECTOR_SCHEMA = schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def make_vectors_df(spark, rows):
    return make_df(
        spark, VECTOR_SCHEMA, [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows]
    )


def validate_and_compute_recall(result, embeddings, query_ids):
    """Check every score and rank, then return recall@10 against the exact nearest neighbours."""
    rows = values(result, "query_id", "rank", "vec_id", "score")
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(embeddings - embeddings[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    keys = [bytes(key) for key in hilbert_keys(cells.T, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert (
        len(set(keys)) == len(keys)
        and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_small_window_suffices_for_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    embeddings = (
        rng.normal(size=(60, 24))[rng.integers(0, 60, 6000)]
        + rng.normal(size=(6000, 24)) / 5
    )
    embeddings[::3] = embeddings[0]
    df = make_vectors_df(spark, enumerate(embeddings.tolist()))
    result = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), curves=4, trial_queries=40, block_rows=64
    )
    assert validate_and_compute_recall(result, embeddings, range(0, 6000, 20)) >= 0.95
    assert result.first().window <= 2 * MIN_WINDOW


def test_tuned_window_generalizes_to_held_out_queries(spark):
    embeddings = np.random.default_rng(1).normal(size=(5000, 32))
    df = make_vectors_df(spark, enumerate(embeddings.tolist()))
    result = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), curves=8, trial_queries=50
    )
    assert result.first().window > MIN_WINDOW
    assert validate_and_compute_recall(result, embeddings, range(0, 5000, 20)) >= 0.9


def test_reported_recall_matches_brute_force_with_many_blocks_per_task(spark):
    embeddings = np.random.default_rng(2).normal(size=(1500, 16))
    df = make_vectors_df(spark, enumerate(embeddings.tolist()))
    result = nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), curves=2, recall=0.7, block_rows=32
    )
    reported_recall = result.first().trial_recall
    assert 0.7 <= reported_recall < 1 and validate_and_compute_recall(
        result, embeddings, range(0, 1500, 50)
    ) == pytest.approx(reported_recall)


def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(
        read_input_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    embeddings = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            neighbour_search(spark, data_dir), embeddings, range(0, len(rows), 100)
        )
        >= 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [4.0]),
        (None, [1.0, 0.0]),
    ]
    df = add_conflicting_columns(
        make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    result = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"), curves=2)
    assert values(result, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, 3),
    ]
    single_vector_df = df.filter("vec_id = 0")
    assert nearest_neighbours(single_vector_df, single_vector_df, curves=2).isEmpty()
    empty_result = nearest_neighbours(make_vectors_df(spark, []), df)
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
