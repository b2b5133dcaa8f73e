"""Test the pivot-distance index against brute-force k-NN search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.rows import frame, values
from tickerloom.llm import vector_search
from tickerloom.llm.queries import nearest_vectors
from tickerloom.llm.vector_search import (
    build_index,
    compute_score_upper_bounds,
    search,
    search_segment,
)


def brute_force_knn(vectors, queries, k):
    results = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, v, -s) for rank, (s, v) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results, key=repr)


def table(spark, key, rows):
    return with_conflicting_columns(
        frame(spark, rows, f"{key} long, vector array<long>")
    )


def test_search_is_exact_with_clusters_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 900, (12, 6))
    points = centres[rng.integers(0, 12, 1500)] + rng.normal(0, 60, (1500, 6))
    points[::3] = points[0]
    points[7] *= 50
    vectors = dict(enumerate(points.astype(int).tolist()))
    vectors |= {-1: [0] * 6, -2: [], -3: [5000, -3], -4: [2**30 + 1] * 7}
    queries = {n: vectors[n] for n in [*range(0, 1500, 50), 7, -1, -2, -3, -4]} | {
        -9: [2**30] * 9
    }
    invalid_rows = [(None, [1] * 6), (2000, None), (2001, [10**6, None])]

    vectors_df = table(
        spark, "vec_id", [*vectors.items(), (7, vectors[7]), *invalid_rows]
    )
    index = build_index(vectors_df, segment_bytes=20_000)
    queries_df = table(
        spark, "query_id", [*queries.items(), (0, queries[0]), *invalid_rows]
    )
    assert values(search(index, queries_df, k=7, block_size=10)) == brute_force_knn(
        vectors, queries, 7
    )
    assert max(index.shells["segments"].to_pylist()) > 1


def test_search_skips_non_finite_vectors_and_may_return_fewer_than_k(
    spark, make_corpus
):
    embeddings = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (100, [math.nan, 1.0]),
        (200, None),
    ]
    embeddings += [(2, [-math.inf, 0.0]), (3, [None, 1.0]), (4, [2.0**43, 0.0])]
    assert values(nearest_vectors(spark, make_corpus(embeddings=embeddings))) == [
        (0, 1, 4, 2**62),
        (0, 2, 1, 511 * 1024),
    ]


@pytest.mark.parametrize("size", [1e7, 1e38])
def test_search_raises_on_int64_score_overflow(spark, make_corpus, size):
    embeddings = [(n, [factor * size, 0.0]) for n, factor in enumerate((1, 1, 3, 2))]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        nearest_vectors(spark, make_corpus(embeddings=embeddings)).collect()


def test_routing_prunes_distant_shells_of_a_large_cell(spark, monkeypatch):
    angles = np.linspace(0, 1, 3000)
    arc = (100_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(int)
    vectors = dict(enumerate(arc.tolist()))
    queries = {n: vectors[n] for n in range(0, 3000, 100)}
    index = build_index(
        table(spark, "vec_id", [*vectors.items()]), 100, 1, segment_bytes=3200
    )
    routed_dfs = []
    original_probe = vector_search._probe
    monkeypatch.setattr(
        vector_search,
        "_probe",
        lambda *args: routed_dfs.append(args[1]) or original_probe(*args),
    )
    monkeypatch.setattr(vector_search, "_BLOCKS_PER_COPY", 5)
    result_df = search(
        index, table(spark, "query_id", [*queries.items()]), k=3, block_size=2
    )
    assert values(result_df) == brute_force_knn(vectors, queries, 3)
    assert len(index.shells) == 30 and routed_dfs[-1].count() < 5 * len(queries)


def test_scores_never_exceed_upper_bounds():
    rng = np.random.default_rng(2)
    queries, vectors, pivot = (rng.integers(-99, 99, (n, 2)) for n in (200, 300, 1))
    radii = np.linalg.norm(vectors - pivot, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    pivot_distances = np.linalg.norm(queries - pivot, axis=1, keepdims=True)
    assert (
        compute_score_upper_bounds(queries, pivot_distances, radii, radii, norms)
        >= queries @ vectors.T
    ).all()


def test_segment_search_prunes_distant_annuli(monkeypatch):
    angles = np.linspace(0, math.pi, 4096)
    vectors = (10_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(int)
    radii = np.linalg.norm(vectors - vectors[0], axis=1)
    segment_rows = [
        {"distance": radii[n], "vec_id": n, "vector": vectors[n]}
        for n in np.argsort(radii)
    ]
    query_block = [{"query_id": 1000, "vector": vectors[1000], "floor": -(2**63)}]
    scored_counts = []
    original_inner_products = vector_search._inner_products
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda a, b: scored_counts.append(len(b)) or original_inner_products(a, b),
    )
    actual = search_segment(
        pa.array(segment_rows), pa.array(query_block), vectors[0].astype(float), 3
    )
    expected = brute_force_knn(
        dict(enumerate(vectors.tolist())), {1000: vectors[1000].tolist()}, 3
    )
    assert actual["vec_id"].to_pylist() == [row[2] for row in expected]
    assert sum(scored_counts) <= 512
