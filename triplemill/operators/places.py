"""Build a gazetteer from the locations table and find each place's nearest neighbour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    lag,
    least,
    lit,
    log,
    min_by,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from triplemill import vocabulary as ids
from triplemill.functions import geo
from triplemill.operators.facts import filter_by_predicates, object_for_predicate
from triplemill.scale.groups import top_per_group
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, pin

# Distances within this tolerance of the minimum are ties, which are broken by the smallest id.
TIE_TOLERANCE_KM = 1e-6

# Side length of the cubic grid cells at level 0. It grows by a factor of four with each level.
_MIN_CELL_SIZE_KM = 4 * TIE_TOLERANCE_KM
_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def extract_place_coordinates(locations: DataFrame) -> DataFrame:
    """Return ``(place, latitude, longitude)`` from each place's valid coordinate node with the smallest id.

    A node is valid if it has exactly one latitude and one longitude, both plain decimals within range.
    """

    def parse_unique_coordinate(predicate: str, max_degrees: int) -> Column:
        min_value = F.min(object_for_predicate(predicate))
        max_value = F.max(object_for_predicate(predicate))
        return when(min_value == max_value, geo.parse_degrees(min_value, max_degrees))

    nodes = (
        filter_by_predicates(locations, ids.LATITUDE, ids.LONGITUDE)
        .groupBy(col("subject").alias("node"))
        .agg(
            parse_unique_coordinate(ids.LATITUDE, 90).alias("latitude"),
            parse_unique_coordinate(ids.LONGITUDE, 180).alias("longitude"),
        )
    )
    place_nodes = (
        filter_by_predicates(locations, ids.GEOLOCATION)
        .select("subject", "object")
        .toDF("place", "node")
    )
    with_coordinates = balanced_join(place_nodes, nodes.dropna(), "node")
    positions = with_coordinates.groupBy("place").agg(
        min_by(struct(*_COORDINATE_COLUMNS), "node").alias("position")
    )
    return positions.select("place", "position.*")


def place_gazetteer(locations: DataFrame) -> DataFrame:
    """Build one row per place with its name, validated coordinates (if any) and direct parent locations."""
    subjects = (
        locations.where(col("subject").isNotNull())
        .groupBy(col("subject").alias("place"))
        .agg(
            bool_or(col("predicate").startswith(ids.PLACE_PREFIX)).alias("is_place"),
            F.min("subject_name").alias("name"),
            sort_array(collect_set(object_for_predicate(ids.CONTAINED_BY))).alias(
                "contained_by"
            ),
        )
    )
    places = subjects.where("is_place").join(
        extract_place_coordinates(locations), "place", "left"
    )
    return places.select("place", "name", *_COORDINATE_COLUMNS, "contained_by")


def find_nearest_places(positions: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Find each place's nearest ``neighbour`` within ``max_km`` and its ``distance_km``, or null if there is none.

    The result is exact, and dense areas cost no more than sparse ones: places with identical coordinates share
    a search, and each place uses a grid resolution adapted to its local density.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    canonical_longitude = (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    places = pin(positions.withColumn("longitude", canonical_longitude)).frame

    # Only the two smallest ids at a position can be a nearest neighbour. The other ids reuse the second one's result.
    points = _with_search_radius(
        top_per_group(places, _COORDINATE_COLUMNS, ["place"], 2), max_km
    )
    result_struct = struct("place", "neighbour", "distance_km")
    results_by_position = (
        _select_nearest(_find_neighbours_in_radius(points, max_km))
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(result_struct).alias("first"), F.max(result_struct).alias("rest"))
    )
    place_result = when(col("place") == col("first.place"), col("first")).otherwise(
        col("rest")
    )
    return balanced_join(
        places, results_by_position, _COORDINATE_COLUMNS, "left"
    ).select(
        "place",
        place_result["neighbour"].alias("neighbour"),
        place_result["distance_km"].alias("distance_km"),
    )


def _with_search_radius(points: DataFrame, max_km: float) -> Pinned:
    """Bound each point's search radius by its distance to adjacent points on a Z-order curve."""
    latitude = col("latitude")
    longitude = col("longitude")
    with_z_order = points.withColumn("curve", geo.z_order(latitude, longitude))
    partitioned_points = with_z_order.repartitionByRange("curve").withColumn(
        "stretch", spark_partition_id()
    )
    curve_window = Window.partitionBy("stretch").orderBy("curve", *_COORDINATE_COLUMNS)
    adjacent_distances = (
        geo.great_circle_km(
            latitude,
            longitude,
            *(lag(name, offset).over(curve_window) for name in _COORDINATE_COLUMNS),
        )
        for offset in (-2, -1, 1, 2)
    )
    radius = least(lit(float(max_km)), *adjacent_distances) + 2 * TIE_TOLERANCE_KM
    level = ceil(log(4.0, col("radius") * (2 / _MIN_CELL_SIZE_KM))).cast("int")
    with_radius = (
        partitioned_points.select("place", *_COORDINATE_COLUMNS, radius.alias("radius"))
        .withColumns(geo.cartesian_km(latitude, longitude))
        .withColumn("level", level)
    )
    return pin(with_radius, levels=collect_set("level"))


def _find_neighbours_in_radius(points: Pinned, max_km: float) -> DataFrame:
    """Join each point to the points in the grid cells (at most eight) that its search radius overlaps at its level.

    A point with a large radius has few others nearby, so each cell is searched by only a few points.
    """

    def cell_index(coordinate: Column) -> Column:
        return floor(coordinate / (F.pow(4.0, "level") * _MIN_CELL_SIZE_KM))

    search_cells = points.frame
    radius = col("radius")
    for axis in _AXES:
        cell_range = sequence(
            cell_index(col(axis) - radius), cell_index(col(axis) + radius)
        )
        search_cells = search_cells.withColumn(axis, explode(cell_range))

    levels = lit(sorted(points.metrics["levels"])).cast("array<int>")
    indexed_points = points.frame.withColumn("level", explode(levels)).select(
        "level",
        *(cell_index(col(axis)).alias(axis) for axis in _AXES),
        struct("place", *_COORDINATE_COLUMNS).alias("other"),
    )
    distance = geo.great_circle_km(
        *map(col, (*_COORDINATE_COLUMNS, "other.latitude", "other.longitude"))
    )
    candidate_pairs = balanced_join(
        indexed_points, search_cells, ["level", *_AXES]
    ).withColumns({"neighbour": col("other.place"), "distance_km": distance})
    is_neighbour = (col("place") != col("neighbour")) & (
        col("distance_km") <= least(radius, lit(max_km))
    )
    return candidate_pairs.where(is_neighbour).select(
        "place", *_COORDINATE_COLUMNS, "neighbour", "distance_km"
    )


def _select_nearest(candidates: DataFrame) -> DataFrame:
    candidates = pin(candidates).frame
    min_distances = candidates.groupBy("place").agg(
        F.min("distance_km").alias("smallest")
    )
    tied_candidates = balanced_join(candidates, min_distances, "place").where(
        col("distance_km") <= col("smallest") + TIE_TOLERANCE_KM
    )
    nearest = F.min(struct("neighbour", "distance_km")).alias("winner")
    return (
        tied_candidates.groupBy("place", *_COORDINATE_COLUMNS)
        .agg(nearest)
        .select("place", *_COORDINATE_COLUMNS, "winner.*")
    )
