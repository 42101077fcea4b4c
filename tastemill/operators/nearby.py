"""Exact geospatial nearest-neighbour search without a cross join of requests and items.

Items are sorted along a Z-order curve and grouped into a balanced tree of bounding boxes with a
fan-out of eight. All requests traverse the tree together, with one join per level, pruning boxes
that cannot contain any of their n nearest items. The cost per request is logarithmic in the
catalog size, regardless of spatial skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import MAX_RESULTS
from tastemill.functions.geo import (
    chord,
    great_circle,
    has_position,
    unit_vector,
    z_order,
)
from tastemill.functions.numeric import round_score
from tastemill.operators.ranking import top_n, with_position
from tastemill.session import get_partition_count
from tastemill.sources.scratch import materialize

DISTANCE_DECIMALS = 6

# Each box has up to 2 ** _BITS_PER_LEVEL children (boxes or items).
_BITS_PER_LEVEL = 3
_AXES = "xyz"

# Pad bounds by this fraction of the earth's radius, which exceeds the error from rounding distances.
_DISTANCE_TOLERANCE = 1e-9

_MIN_SQUARED_DISTANCE = " + ".join(
    f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES
)
_MAX_SQUARED_DISTANCE = " + ".join(
    f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in _AXES
)


def _index_by_z_order(items: DataFrame) -> DataFrame:
    geotagged = items.filter(has_position("latlng")).selectExpr(
        "appid", "iid", "latlng AS place"
    )
    # Ties are broken by ascending id, so only the first MAX_RESULTS items at a location can ever be returned.
    candidates = top_n(geotagged, ["appid", "place"], ["iid"], MAX_RESULTS).drop("rank")
    return with_position(
        candidates.withColumn("curve", z_order("place")), "appid", ["curve", "iid"]
    )


def _build_bounding_boxes(indexed_items: DataFrame, depth: int) -> DataFrame:
    points = indexed_items.withColumns(unit_vector("place")).withColumn(
        "level", F.expr(f"explode(sequence(1, {depth}))")
    )
    bounds = [
        F.expr(f"{agg}({a}) AS {side}_{a}")
        for a in _AXES
        for agg, side in (("min", "low"), ("max", "high"))
    ]
    box_id = F.expr(f"shiftright(position - 1, level * {_BITS_PER_LEVEL}) AS box")
    return points.groupBy("appid", "level", box_id).agg(
        F.expr("count(*) AS size"), *bounds
    )


def _expand_frontier(frontier: DataFrame, boxes: DataFrame) -> DataFrame:
    """Replace each request's ``parent`` boxes with their children, pruning those outside the search radius."""
    children = frontier.join(
        boxes.withColumn("parent", F.shiftright("box", _BITS_PER_LEVEL)),
        ["appid", "parent"],
    )
    bounds = (
        f"sqrt({_MIN_SQUARED_DISTANCE}) AS near",
        f"sqrt({_MAX_SQUARED_DISTANCE}) AS far",
    )
    with_bounds = children.selectExpr(
        "request_id", "appid", "n", "reach", *_AXES, "box AS parent", "size", *bounds
    )
    with_counts = with_bounds.filter(
        f"near <= reach + {_DISTANCE_TOLERANCE}"
    ).withColumn(
        "within_far",
        F.expr(
            "sum(size) OVER (PARTITION BY request_id ORDER BY far ROWS UNBOUNDED PRECEDING)"
        ),
    )
    # Shrink the search radius to the smallest distance known to contain at least n items.
    radius = F.expr(
        "least(reach, min(IF(within_far >= n, far, NULL)) OVER (PARTITION BY request_id))"
    )
    return (
        with_counts.withColumn("reach", radius)
        .filter(f"near <= reach + {_DISTANCE_TOLERANCE}")
        .select(frontier.columns)
    )


def find_nearest_items(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return each request's ``n`` nearest items as ``request_id``, ``rank``, ``iid`` and ``distance``.

    Requests have ``request_id``, ``appid``, ``n``, ``latlng``, and optionally a ``radius`` in ``unit``.
    """
    valid_requests = requests.filter(
        has_position("latlng") & F.col("n").between(1, MAX_RESULTS)
    )
    valid_requests = valid_requests.repartition(
        get_partition_count(requests.sparkSession), "request_id"
    )
    indexed_items = _index_by_z_order(items)
    max_item_count = indexed_items.agg(F.max("total")).first()[0] or 1
    depth = max(((max_item_count - 1).bit_length() - 1) // _BITS_PER_LEVEL, 1)
    boxes = materialize(_build_bounding_boxes(indexed_items, depth))

    initial_state = {
        **unit_vector("latlng"),
        "reach": chord("radius", "unit"),
        "parent": F.expr("0L"),
    }
    frontier = valid_requests.withColumns(initial_state).select(
        "request_id", "appid", "n", *initial_state
    )
    for level in range(depth, 0, -1):
        frontier = _expand_frontier(frontier, boxes.filter(f"level = {level}"))

    leaves = indexed_items.selectExpr(
        "appid",
        f"shiftright(position - 1, {_BITS_PER_LEVEL}) AS parent",
        "iid",
        "place",
    )
    candidates = (
        frontier.select("request_id", "appid", "parent")
        .join(leaves, ["appid", "parent"])
        .drop("appid")
    )
    distances = candidates.join(valid_requests, "request_id").withColumn(
        "distance", great_circle("latlng", "place", "unit")
    )
    in_radius = distances.filter("radius IS NULL OR distance <= radius")
    ranked = top_n(
        in_radius,
        ["request_id"],
        [round_score(F.col("distance"), DISTANCE_DECIMALS), "iid"],
        MAX_RESULTS,
    )
    return ranked.filter("rank <= n").select("request_id", "rank", "iid", "distance")
