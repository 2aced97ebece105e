"""Parse state geometries from GeoJSON and map each client's home coordinates to a state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite, safe_divide
from tillwatch.sources.storage import materialize

_FEATURE_SCHEMA = """
    properties struct<STUSPS: string, NAME: string, STATEFP: string>,
    geometry struct<type: string, coordinates: string>
"""
_POLYGONS_SCHEMA = "array<array<array<array<double>>>>"

# Latitude bands are narrow because a point is tested against all of a polygon's edges in its band.
_BAND_DEGREES = 0.25
_COLUMN_DEGREES = 4.0


def parse_state_shapes(features: DataFrame) -> DataFrame:
    """Return one shape per state code, from the last feature with a code, a name and a polygonal geometry.

    ``polygons`` nests polygons, rings, vertices and [longitude, latitude]. A polygon's first ring is
    its exterior ring and the others are holes.
    """
    geometry_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    as_multipolygon = F.concat(F.lit("["), coordinates, F.lit("]"))
    polygons = F.when(geometry_type == "Polygon", as_multipolygon).when(
        geometry_type == "MultiPolygon", coordinates
    )
    parsed = features.select(
        "feature_no", F.inline(F.array(F.from_json("feature", _FEATURE_SCHEMA)))
    )
    shapes = parsed.select(
        "feature_no",
        F.col("properties.STUSPS").alias("state_code"),
        F.col("properties.NAME").alias("state_name"),
        F.col("properties.STATEFP").alias("statefp"),
        F.from_json(polygons, _POLYGONS_SCHEMA).alias("polygons"),
    )
    valid_shapes = shapes.filter(
        (F.col("state_code") != "")
        & (F.col("state_name") != "")
        & F.col("polygons").isNotNull()
    )
    return valid_shapes.groupBy("state_code").agg(
        *[
            F.max_by(name, "feature_no").alias(name)
            for name in ("state_name", "statefp", "polygons")
        ]
    )


def _cell_index(degrees: Column, cell_size: float) -> Column:
    """Return the grid cell index along one axis, clamping coordinates to [-180, 180]."""
    return F.floor(
        F.least(F.greatest(degrees, F.lit(-180.0)), F.lit(180.0)) / cell_size
    )


def _explode_cell_range(min_col: str, max_col: str, cell_size: float) -> Column:
    return F.explode(
        F.sequence(
            _cell_index(F.col(min_col), cell_size),
            _cell_index(F.col(max_col), cell_size),
        )
    )


def _ring_edges(ring: Column) -> Column:
    """Return a ring's edges, each oriented by increasing y so that winding order cannot affect the arithmetic."""

    def build_edge(start: Column, index: Column) -> Column:
        end = F.get(ring, (index + 1) % F.size(ring))
        endpoints = [
            F.struct(F.get(vertex, 1).alias("y"), F.get(vertex, 0).alias("x"))
            for vertex in (start, end)
        ]
        low = F.least(*endpoints)
        high = F.greatest(*endpoints)
        return F.struct(
            low.x.alias("x1"), low.y.alias("y1"), high.x.alias("x2"), high.y.alias("y2")
        )

    return F.transform(ring, build_edge)


def _build_grid_index(states: DataFrame) -> DataFrame:
    """Build a spatial index with one row per polygon and candidate cell, holding the edges in that cell's band."""
    polygon_keys = ["state_code", "state_name", "polygon_no"]
    edges = (
        states.select(
            "state_code",
            "state_name",
            F.posexplode("polygons").alias("polygon_no", "rings"),
        )
        .select(*polygon_keys, F.posexplode("rings").alias("ring_no", "ring"))
        .select(*polygon_keys, "ring_no", F.inline(_ring_edges(F.col("ring"))))
        .withColumn("band", _explode_cell_range("y1", "y2", _BAND_DEGREES))
    )
    rings = edges.groupBy(*polygon_keys, "band", "ring_no").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        F.min(F.least("x1", "x2")).alias("west"),
        F.max(F.greatest("x1", "x2")).alias("east"),
    )
    bands = rings.groupBy(*polygon_keys, "band").agg(
        F.collect_list(
            F.struct((F.col("ring_no") > 0).alias("is_hole"), "edges")
        ).alias("rings"),
        F.min("west").alias("west"),
        F.max("east").alias("east"),
    )
    return bands.withColumn(
        "column", _explode_cell_range("west", "east", _COLUMN_DEGREES)
    )


def _is_strictly_inside(x: Column, y: Column, rings: Column) -> Column:
    """Run a point-in-polygon test by ray casting eastwards. Points in a hole or on an edge are outside."""

    def cross_product(edge: Column) -> Column:
        return (edge.x2 - edge.x1) * (y - edge.y1) - (x - edge.x1) * (edge.y2 - edge.y1)

    def is_on_edge(edge: Column) -> Column:
        in_bbox = y.between(edge.y1, edge.y2) & x.between(
            F.least(edge.x1, edge.x2), F.greatest(edge.x1, edge.x2)
        )
        return in_bbox & (cross_product(edge) == 0)

    def is_in_ring(ring: Column) -> Column:
        return (
            F.size(
                F.filter(
                    ring.edges,
                    lambda edge: (edge.y1 <= y)
                    & (y < edge.y2)
                    & (cross_product(edge) > 0),
                )
            )
            % 2
            == 1
        )

    in_exterior_ring = F.exists(rings, lambda ring: ~ring.is_hole & is_in_ring(ring))
    is_excluded = F.exists(
        rings,
        lambda ring: (ring.is_hole & is_in_ring(ring))
        | F.exists(ring.edges, is_on_edge),
    )
    return in_exterior_ring & ~is_excluded


def map_home_states(cardholders: DataFrame, states: DataFrame) -> DataFrame:
    """Return the state of each client whose home is strictly inside one. Overlaps resolve to the lowest code.

    Homes and polygons are equi-joined on grid cell, so each home is tested against a few nearby
    edges rather than every shape.
    """
    x, y = F.col("longitude"), F.col("latitude")
    homes = cardholders.filter(is_finite(x) & is_finite(y)).select(
        F.col("id").alias("client_id"),
        x,
        y,
        _cell_index(y, _BAND_DEGREES).alias("band"),
        _cell_index(x, _COLUMN_DEGREES).alias("column"),
    )
    candidates = homes.join(
        materialize(_build_grid_index(states), "state-grid"), ["band", "column"]
    )
    matches = candidates.filter(
        x.between(F.col("west"), F.col("east"))
        & _is_strictly_inside(x, y, F.col("rings"))
    )
    return matches.groupBy("client_id").agg(
        F.min("state_code").alias("state_code"),
        F.min_by("state_name", "state_code").alias("state_name"),
    )


def compute_mapping_coverage(cardholders: DataFrame, state_map: DataFrame) -> DataFrame:
    """Return a one-row summary of how many clients have coordinates and how many of those map to a state."""
    located_count = F.count_if(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    mapped_count = F.count("state_code")
    clients = cardholders.withColumnRenamed("id", "client_id").join(
        state_map, "client_id", "left"
    )
    return clients.agg(
        F.count("*").alias("client_cnt"),
        located_count.alias("located_cnt"),
        mapped_count.alias("mapped_cnt"),
        (located_count - mapped_count).alias("unmapped_cnt"),
        safe_divide(mapped_count, located_count).alias("coverage"),
    )
