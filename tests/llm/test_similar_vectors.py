import math

import numpy as np
import pytest

from millrace.llm import frames
from millrace.llm.similar_vectors import RotatedCodes, similar_vector_groups
from tests.llm.corpus import connected_component_ids, with_conflicting_columns
from tests.support import create_df, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vector):
    return vector / np.linalg.norm(vector, axis=-1, keepdims=True)


def make_vector_with_similarity(rng, vector, cosine):
    noise = rng.normal(size=len(vector))
    return cosine * vector + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - noise @ vector * vector
    )


def test_cosine_estimates_are_unbiased_and_consistent_with_reported_error():
    rng = np.random.default_rng(0)
    vector = np.eye(24)[0]
    query = make_vector_with_similarity(rng, vector, 0.8)
    quantizers = [RotatedCodes(seed) for seed in range(500)]
    results = [
        quantizer.estimate(*quantizer.encode(vector[None]), query[None])
        for quantizer in quantizers
    ]
    cosines, errors = (np.ravel(column) for column in zip(*results))
    assert cosines.mean() == pytest.approx(0.8, abs=0.01)
    assert cosines.std() == pytest.approx(0.6 * errors.mean(), rel=0.1)


def generate_similar_vectors():
    """Return input rows and their expected groups, computed by brute force.

    Includes pairs just above and below the threshold, a dense cluster and exact duplicates.
    """
    rng = np.random.default_rng(3)
    vectors = list(l2_normalize(rng.normal(size=(400, 48))))
    vectors += [
        make_vector_with_similarity(rng, v, 0.93 + rng.choice([-1e-9, 1e-9]))
        for v in vectors
    ]
    vectors += [
        3 * make_vector_with_similarity(rng, vectors[0], 0.965) for _ in range(150)
    ] + [vectors[1]] * 100
    labels = np.array([int(n % 10 == 9) for n in range(len(vectors))])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = connected_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]
    return list(zip(range(len(vectors)), vectors, labels)), expected


def test_groups_match_brute_force(spark):
    values, expected = generate_similar_vectors()
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, values), "id", "vector", "n_links"
    )
    assert rows(similar_vector_groups(vectors_df)) == expected


def test_partitioned_search_counts_every_edge_once(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    values, expected = generate_similar_vectors()
    options = {"move_cost": 10, "block_rows": 32, "links_per_task": 150}
    assert (
        rows(similar_vector_groups(create_df(spark, VECTOR_SCHEMA, values), **options))
        == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    values = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    values += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    singletons = [(row[0], 0, row[0], True) for row in values]
    values += [(30, [1e300, 1e300], 0), (31, [1e-300, 1e-300], 0)] * 2 + [
        (None, [1.0, 1.0], 0)
    ]
    actual = rows(similar_vector_groups(create_df(spark, VECTOR_SCHEMA, values)))
    assert actual == [*singletons, (30, 1, 30, True), (31, 1, 30, False)]


def test_empty_input_returns_no_groups(spark):
    assert (
        rows(similar_vector_groups(create_df(spark, VECTOR_SCHEMA, []), within=None))
        == []
    )


def test_id_with_multiple_vectors_counts_each_edge_once(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    values = [(1, unit_x), (1, unit_y), (2, unit_x), (3, [1.0, 0.1]), (4, [0.1, 1.0])]
    vectors_df = create_df(spark, "vec_id bigint, embedding array<double>", values)
    actual = rows(
        similar_vector_groups(vectors_df, within=None),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == [(1, 3, 1), (2, 2, 1), (3, 2, 1), (4, 1, 1)]
