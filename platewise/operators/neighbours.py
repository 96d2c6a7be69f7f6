"""Spatial analysis of restaurants: nearby competitors and density-based clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.geo import is_valid_coordinate, to_geo_point
from platewise.functions.labels import valid_rating_or_null
from platewise.functions.text import or_default
from platewise.operators.components import connected_components
from platewise.operators.keyed import top_n_per_key, skew_safe_join
from platewise.operators.proximity import DENSE_CELL_THRESHOLD, Grid
from platewise.sources.storage import checkpoint


def located_places(raw_restaurants: DataFrame) -> DataFrame:
    """Return the minimum `position` and maximum valid `rating` of each place with an id and valid coordinates."""
    return (
        raw_restaurants.filter(
            F.isnotnull("place_id")
            & is_valid_coordinate(F.col("latitude"), F.col("longitude"))
        )
        .groupBy("place_id")
        .agg(
            F.min(F.struct("latitude", "longitude")).alias("spot"),
            F.max(valid_rating_or_null(F.col("rating"))).alias("rating"),
        )
        .select(
            "place_id",
            "rating",
            to_geo_point(F.col("spot.latitude"), F.col("spot.longitude")).alias(
                "position"
            ),
        )
    )


def _with_competitor_stats(places: DataFrame, grid: Grid) -> DataFrame:
    """Add `competitors`, `better_rated` and `competitor_avg_rating`.

    Places with the same position and rating share one radius search. The results include the place itself,
    so it is subtracted from the totals.
    """
    # Grouping by numeric columns is several times faster than by a struct, and there is one row per radius match.
    point_key = ("lat", "lng", "rating")
    places = places.select("*", "position.lat", "position.lng")
    points = checkpoint(
        places.groupBy("position", *point_key).agg(F.count("*").alias("places"))
    )

    rating = F.col("rating")
    near_rating = F.col("near.rating")
    near_count = F.col("near.places")
    competitor_rating_sum = F.sum(near_rating * near_count) - or_default(rating, 0.0)
    rated_competitor_count = F.sum(
        F.when(near_rating.isNotNull(), near_count)
    ) - rating.isNotNull().cast("int")
    stats = (
        grid.within_radius(
            points.drop("places"), points, {"places": F.sum}, by=["rating"]
        )
        .groupBy(*point_key)
        .agg(
            (F.sum(near_count) - 1).alias("competitors"),
            F.sum(F.when(near_rating > rating, near_count).otherwise(0)).alias(
                "better_rated"
            ),
            F.try_divide(competitor_rating_sum, rated_competitor_count).alias(
                "competitor_avg_rating"
            ),
        )
    )
    return skew_safe_join(places, stats, point_key, nulls_match=True)


def _with_nearest(df: DataFrame, places: DataFrame, grid: Grid) -> DataFrame:
    """Add `nearest_place_id`: the smallest other id at the same position, or else the nearest neighbour's id."""
    place_id = F.col("place_id")
    first_id = F.col("first_id")
    sites = checkpoint(
        top_n_per_key(places, ["position"], ["place_id"], 2, "number")
        .groupBy("position")
        .agg(
            F.min(place_id).alias("first_id"),
            F.max(F.when(F.col("number") == 2, place_id)).alias("second_id"),
        )
    )
    nearest_sites = (
        grid.closest_candidates(sites.drop("second_id"), sites.drop("second_id"))
        .filter(F.col("near.first_id") != first_id)
        .groupBy("first_id")
        .agg(
            F.min(
                F.struct("distance_m", F.col("near.first_id").alias("place_id"))
            ).alias("elsewhere")
        )
    )
    colocated_id = F.when(place_id == first_id, F.col("second_id")).otherwise(first_id)
    colocated = F.when(
        colocated_id.isNotNull(),
        F.struct(F.lit(0.0).alias("distance_m"), colocated_id.alias("place_id")),
    )
    joined = skew_safe_join(
        df, sites.join(nearest_sites, "first_id", "left"), ["position"]
    )
    return joined.withColumn(
        "nearest_place_id", F.least(colocated, "elsewhere")["place_id"]
    )


def nearby_competitors(
    raw_restaurants: DataFrame, radius_m: float = 300, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Compute each place's competitor statistics and nearest neighbour within the radius."""
    grid = Grid(radius_m, crowd=crowd)
    places = checkpoint(located_places(raw_restaurants))
    return _with_nearest(_with_competitor_stats(places, grid), places, grid).select(
        "place_id",
        "rating",
        "competitors",
        "better_rated",
        "competitor_avg_rating",
        "nearest_place_id",
    )


def _build_sites(places: DataFrame, grid: Grid, min_neighbours: int) -> DataFrame:
    """Return one row per position, with its smallest place id as `site` and a flag for DBSCAN core points."""
    sites = checkpoint(
        places.groupBy("position").agg(
            F.min("place_id").alias("site"), F.count("*").alias("places")
        )
    )
    return (
        grid.within_radius(sites.drop("places"), sites, {"places": F.sum})
        .groupBy("site", "position")
        .agg((F.sum("near.places") > min_neighbours).alias("is_core"))
    )


def _assign_site_districts(sites: DataFrame, grid: Grid) -> DataFrame:
    """Assign a `district_id` to each core and border site.

    The graph's nodes are the representatives of core sites. A core site is assigned its representative's
    connected component, and a non-core site the smallest component id among its neighbouring nodes.
    """
    core_sites = checkpoint(grid.with_representative(sites.filter("is_core"), "site"))
    non_core_sites = sites.filter(~F.col("is_core")).withColumn(
        "representative", F.col("site")
    )
    edges = checkpoint(
        grid.within_radius(
            core_sites.unionByName(non_core_sites).drop("site"),
            core_sites,
            {"representative": F.min},
        )
        .select(
            "is_core",
            F.col("representative").alias("site"),
            F.col("near.representative").alias("node"),
        )
        .distinct()
    )
    components = connected_components(edges.filter("is_core").drop("is_core"))

    border_edges = edges.filter(~F.col("is_core")).drop("is_core")
    site_to_node = core_sites.select(
        "site", F.col("representative").alias("node")
    ).unionByName(border_edges)
    return (
        skew_safe_join(site_to_node, components, ["node"])
        .groupBy("site")
        .agg(F.min(F.coalesce("component", "node")).alias("district_id"))
    )


def dining_districts(
    raw_restaurants: DataFrame,
    radius_m: float = 100,
    min_neighbours: int = 3,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Cluster places into districts with DBSCAN, adding each district's size and mean rating.

    A place is `core` if at least `min_neighbours` others are within the radius, and core places within the
    radius of each other share a district. A non-core place within the radius of a core place is `border`
    and is assigned to the neighbouring district with the smallest id. The rest are `isolated` (noise).
    """
    grid = Grid(radius_m, crowd=crowd)
    places = checkpoint(located_places(raw_restaurants))
    sites = checkpoint(_build_sites(places, grid, min_neighbours))
    clustered = skew_safe_join(
        places,
        sites.join(_assign_site_districts(sites, grid), "site", "left"),
        ["position"],
    )

    role = (
        F.when(F.col("is_core"), "core")
        .when(F.isnotnull("district_id"), "border")
        .otherwise("isolated")
    )
    members = checkpoint(
        clustered.select("place_id", role.alias("role"), "district_id", "rating")
    )
    district_stats = members.groupBy("district_id").agg(
        F.count("*").alias("district_size"),
        F.avg("rating").alias("district_avg_rating"),
    )
    return skew_safe_join(members, district_stats, ["district_id"]).drop("rating")
