import random
from fractions import Fraction

from millrace.functions import geo
from millrace.functions.registry import register_functions
from millrace.operators.geofence import locate_in_fences, prepare_fences
from tests.support import evaluate_expression, create_df, rows

SQUARE_WITH_HOLE = [[(0, 0), (8, 0), (8, 8), (0, 8)], [(2, 2), (6, 2), (6, 6), (2, 6)]]
COMB_POLYGON = [[(0, 0), (8, 0), (8, 8), (6, 2), (4, 8), (2, 2), (0, 8)]]


def as_wkt(rings):
    ring_texts = (", ".join(f"{x} {y}" for x, y in [*ring, ring[0]]) for ring in rings)
    return "POLYGON (" + ", ".join(f"({text})" for text in ring_texts) + ")"


def reference_covers(rings, x, y):
    """Test point-in-polygon with the even-odd rule, a northward ray and rational arithmetic."""
    crossings = 0
    for ring in rings:
        for a, b in zip(ring, [*ring[1:], ring[0]]):
            (x1, y1), (x2, y2) = sorted([a, b])
            if x1 == x2 == x and y1 <= y <= y2:
                return True
            if x1 <= x <= x2 and x1 != x2:
                edge_y = y1 + Fraction(x - x1, x2 - x1) * (y2 - y1)
                if edge_y == y:
                    return True
                crossings += edge_y > y and x < x2
    return crossings % 2 == 1


def test_point_in_polygon_matches_exact_reference(spark):
    rng = random.Random(2)
    random_polygons = [
        [[(rng.randrange(9), rng.randrange(9)) for _ in range(7)]] for _ in range(20)
    ]
    polygons = dict(enumerate([SQUARE_WITH_HOLE, COMB_POLYGON, *random_polygons]))
    points = [
        (key, x, y) for key in polygons for x in range(-1, 10) for y in range(-1, 10)
    ]
    invalid_points = [(0, None, 1.0), (0, float("nan"), 1.0), (99, 1.0, 1.0)]
    polygons_df = create_df(
        spark, "key int, wkt string", [(k, as_wkt(r)) for k, r in polygons.items()]
    )
    positions_df = create_df(
        spark, "key int, longitude double, latitude double", points + invalid_points
    )
    located_df = locate_in_fences(
        positions_df, prepare_fences(polygons_df, "wkt"), ["key"]
    )
    assert rows(located_df) == [
        (k, x, y, reference_covers(polygons[k], x, y)) for k, x, y in points
    ]


def test_is_polygon_accepts_only_complete_polygon_wkt(spark):
    valid = [
        "polygon((0 0,1 0,1 1,0 0))",
        " POLYGON ( ( -1.5 0, 1e1 0 , 1 1, -1.5 0 ) ) ",
    ]
    valid.append(as_wkt([[(x, x * x) for x in range(20_000)]]))
    invalid = [
        "",
        "POLYGON EMPTY",
        "POINT (1 2)",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)",
        "POLYGON (())",
    ]
    assert (
        evaluate_expression(spark, geo.is_polygon("v"), "string", valid + invalid)
        == [True] * 3 + [False] * 5
    )


def test_fence_status_is_null_for_unknown_position(spark):
    statuses = evaluate_expression(
        spark, geo.fence_status("v"), "boolean", [True, False, None]
    )
    assert statuses == ["INSIDE", "OUTSIDE", None]


def test_geofence_functions_are_callable_from_sql(spark):
    register_functions(spark)
    path_df = create_df(spark, "step int, x double", enumerate([-1.0, 1.0, 2.0, 4.0]))
    transitions_df = spark.sql(
        """
        SELECT step, fence_transition(was, status) FROM (
            SELECT *, lag(status) OVER (ORDER BY step) AS was
            FROM (SELECT step, fence_status(4, x, {wkt}) AS status FROM {path}))
        """,
        path=path_df,
        wkt=as_wkt(SQUARE_WITH_HOLE),
    )
    assert rows(transitions_df) == list(
        enumerate(["OUTSIDE", "ENTERING", "INSIDE", "LEAVING"])
    )
