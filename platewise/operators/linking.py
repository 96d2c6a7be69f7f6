"""Entity resolution: identify listings of the same venue, within and across the two sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.geo import is_valid_coordinate, to_geo_point
from platewise.functions.text import phone_digits, plain_name
from platewise.operators.components import connected_components
from platewise.operators.keyed import skew_safe_join, union_batches
from platewise.operators.proximity import DENSE_CELL_THRESHOLD, Grid
from platewise.operators.spelling import name_edit_distance, find_similar_names
from platewise.sources.storage import checkpoint


def recover_missing_ids(
    raw_restaurants: DataFrame, observations: DataFrame
) -> DataFrame:
    """Look up missing place ids by city, name and address, and report the outcome for each venue.

    The inputs are unioned and aggregated twice, first with the id and then without it, to avoid a join.
    """
    venue_key = ("city", "name", "formatted_address")
    is_missing_id = F.isnull("place_id")
    is_candidate = (
        ~is_missing_id & F.isnotnull("name") & F.isnotnull("formatted_address")
    )
    unioned = union_batches(
        [
            raw_restaurants.filter(is_missing_id | is_candidate).select(
                *venue_key, "place_id"
            ),
            observations.filter(is_candidate).select(*venue_key, "place_id"),
        ]
    )
    id_count = F.count("place_id")
    outcome = (
        F.when(id_count == 0, "unknown")
        .when(id_count == 1, "recovered")
        .otherwise("ambiguous")
    )
    return (
        unioned.groupBy(*venue_key, "place_id")
        .count()
        .groupBy(*venue_key)
        .agg(
            F.sum(F.when(is_missing_id, F.col("count"))).alias("listings"),
            id_count.alias("candidates"),
            F.when(id_count == 1, F.min("place_id")).alias("recovered_place_id"),
            outcome.alias("outcome"),
        )
        .filter(F.isnotnull("listings"))
    )


def _select_names_and_positions(listings: DataFrame, id_column: str) -> DataFrame:
    """Select the id, normalized `name` and `position`, dropping rows that lack any of them."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        listings.filter(
            F.isnotnull(id_column) & is_valid_coordinate(latitude, longitude)
        )
        .select(
            id_column,
            plain_name(F.col("name")).alias("name"),
            to_geo_point(latitude, longitude).alias("position"),
        )
        .filter(F.col("name") != "")
    )


def _find_dense_area_candidates(
    probes: DataFrame, indexed_places: DataFrame, grid: Grid, max_edits: int
) -> DataFrame:
    """Find candidates in cells too dense for pairwise comparison: match similar names, then the nearest places."""
    similar_names = find_similar_names(
        probes, indexed_places, "_cell", max_edits, grid.crowd
    )
    name_probes = (
        skew_safe_join(probes, similar_names, ["_cell", "name"], "inner")
        .drop("_cell", "name")
        .distinct()
    )
    name_grid = Grid(grid.radius_m, ["place_name"], grid.crowd)
    return name_grid.closest_candidates(
        checkpoint(name_probes), indexed_places.drop("_cell")
    )


def match_businesses_to_places(
    businesses: DataFrame,
    raw_restaurants: DataFrame,
    radius_m: float = 150,
    max_edits: int = 2,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Match each business to the place within the radius that has the most similar normalized name.

    The edit distance must not exceed `max_edits`. Ties are broken by geographic distance, then by smallest id.
    """
    grid = Grid(radius_m, crowd=crowd)
    probes = grid.around(_select_names_and_positions(businesses, "id").distinct())
    sites = (
        _select_names_and_positions(raw_restaurants, "place_id")
        .groupBy(F.col("name").alias("place_name"), "position")
        .agg(F.min("place_id").alias("place_id"))
    )
    indexed_places = grid.home(checkpoint(sites))
    dense_cells = grid.crowded_cubes(indexed_places)

    candidates = []
    if not dense_cells.isEmpty():
        dense_inputs = (
            skew_safe_join(df, dense_cells, grid.key, "left_semi")
            for df in (probes, indexed_places)
        )
        candidates.append(_find_dense_area_candidates(*dense_inputs, grid, max_edits))
        indexed_places = skew_safe_join(
            indexed_places, dense_cells, grid.key, "left_anti"
        )
    candidates.append(
        grid.pairs(probes, indexed_places)
        .withColumn("place_name", F.col("near.place_name"))
        .withColumn("name_distance", name_edit_distance(max_edits))
        .filter(F.col("name_distance") >= 0)
    )
    sort_key = F.struct("name_distance", "distance_m", "near.place_id").alias("merit")
    return (
        union_batches(
            df.select(F.col("id").alias("business_id"), sort_key) for df in candidates
        )
        .groupBy("business_id")
        .agg(F.min("merit").alias("best"))
        .select("business_id", "best.place_id", "best.name_distance", "best.distance_m")
    )


def listing_key(source: str, id_column: str) -> Column:
    """Prefix an id with its source, e.g. `places:x1`. Return null if the id is null or empty."""
    return F.concat(F.lit(f"{source}:"), F.nullif(id_column, F.lit("")))


def _as_listings(
    df: DataFrame, source: str, id_column: str, phone_column: str
) -> DataFrame:
    return df.filter(F.col(id_column) != "").select(
        listing_key(source, id_column).alias("listing"),
        phone_digits(F.col(phone_column)).alias("phone"),
        "name",
        "latitude",
        "longitude",
    )


def duplicate_listing_clusters(
    raw_restaurants: DataFrame,
    businesses: DataFrame,
    radius_m: float = 100,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Cluster listings from both sources, linking them transitively by phone number or by name within the radius.

    Listings that share a phone number are linked to the smallest listing key rather than pairwise, so the
    edge count stays linear even when a whole restaurant chain uses one number.
    """
    listings = union_batches(
        [
            _as_listings(
                raw_restaurants, "places", "place_id", "formatted_phone_number"
            ),
            _as_listings(businesses, "business", "id", "phone"),
        ]
    )
    listings = checkpoint(listings.distinct())
    with_phone = listings.filter(F.isnotnull("phone"))
    min_listing_per_phone = with_phone.groupBy("phone").agg(
        F.min("listing").alias("other")
    )
    phone_edges = skew_safe_join(
        with_phone, min_listing_per_phone, ["phone"], "inner"
    ).select("listing", "other")

    grid = Grid(radius_m, ["name"], crowd)
    points = checkpoint(
        grid.with_representative(
            _select_names_and_positions(listings, "listing"), "listing"
        )
    )
    nearby = grid.within_radius(
        points.drop("listing"), points, {"representative": F.min}
    )
    name_edges = points.select("listing", "representative").union(
        nearby.select("representative", "near.representative")
    )

    components = connected_components(phone_edges.union(name_edges))
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    clusters = skew_safe_join(
        components, sizes, ["component"], "inner"
    ).withColumnRenamed("node", "listing")
    return (
        listings.select("listing")
        .distinct()
        .join(clusters, "listing", "left")
        .select(
            "listing",
            F.coalesce("component", "listing").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
