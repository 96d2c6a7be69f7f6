"""Tests comparing spatial search and clustering with brute-force results, especially in dense areas."""

import random

import pytest
from pyspark.sql import functions as F

from platewise.operators import linking, neighbours, spelling
from platewise.operators.components import connected_components
from platewise.operators.proximity import Grid
from platewise.queries import sql
from platewise.schemas import TEXT, struct_of
from platewise.sources.tables import read_tables, create_settings_table
from tests.samples import make_listing
from tests.support import assert_same_rows, make_table, run_sql, values, write_rows

# Low enough that a few hundred test places produce dense cells at several grid levels.
SMALL_DENSITY_THRESHOLD = 6


@pytest.fixture(scope="module")
def crowds(tmp_path_factory):
    """Write venue clusters from a single point up to a kilometre wide, including at the antimeridian and a pole."""
    rng = random.Random(8)
    folder = tmp_path_factory.mktemp("crowds")

    def make_venue() -> dict:
        latitude, longitude = rng.choice(
            [(48.0, 2.0), (48.0, 2.0), (48.0027, 2.0), (-17.0, 180.0), (89.99, 0.0)]
        )
        max_offset = rng.choice([0, 1e-5, 3e-4, 2e-3, 8e-3, 8e-3])
        name = rng.choice(["", "Café ", "x" * 46]) + "".join(
            rng.choices("abé寿", k=rng.randint(1, 6))
        )
        return {
            "name": name,
            "latitude": latitude + rng.uniform(-max_offset, max_offset),
            "longitude": (longitude + rng.uniform(-max_offset, max_offset) + 180) % 360
            - 180,
            "rating": rng.choice([None, 0.0, 3.3, 4.1, 4.7]),
        }

    places = [make_listing(f"p{n % 500}", **make_venue()) for n in range(540)]
    businesses = [{"id": f"b{n % 180}", **make_venue()} for n in range(200)]
    write_rows(folder / "raw_restaurants.parquet", "raw_restaurants", places)
    write_rows(folder / "raw_businesses.parquet", "raw_businesses", businesses)
    return str(folder)


@pytest.mark.parametrize(
    ("search", "inputs"),
    [
        (neighbours.nearby_competitors, ["raw_restaurants"]),
        (neighbours.dining_districts, ["raw_restaurants"]),
        (linking.match_businesses_to_places, ["raw_businesses", "raw_restaurants"]),
        (linking.duplicate_listing_clusters, ["raw_restaurants", "raw_businesses"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_dense_area_search_matches_brute_force(spark, crowds, search, inputs):
    actual_df = search(
        *read_tables(spark, crowds, *inputs), crowd=SMALL_DENSITY_THRESHOLD
    )
    assert_same_rows(actual_df, run_sql(sql.statement(search.__name__), crowds))


def test_dense_area_search_avoids_all_pairs_comparison(spark):
    rng, count = random.Random(1), 3000
    rows = [
        make_listing(
            str(n), latitude=48 + rng.random() / 1e4, longitude=2 + rng.random() / 1e4
        )
        for n in range(count)
    ]
    places_df = neighbours.located_places(
        make_table(spark, "raw_restaurants", rows)
    ).withColumn("places", F.lit(1))

    within_radius_df = Grid(300).within_radius(places_df, places_df, {"places": F.sum})
    row_count, pairs_covered = within_radius_df.agg(
        F.count("*"), F.sum("near.places")
    ).first()

    assert pairs_covered == count**2
    assert row_count <= 8 * count
    assert Grid(300).closest_candidates(places_df, places_df).count() < count**2 / 10


@pytest.mark.parametrize(
    "shared_start", ["", "thegrandoldrestaurantandbrasserieofthenorthquarter"]
)
def test_long_names_in_one_cell_avoid_all_pairs_comparison(spark, shared_start):
    count = 1000
    suffix = F.left(
        F.sha2(F.col("id").cast("string"), 256), F.lit(56 - len(shared_start))
    )
    names_df = spark.range(count).select(
        F.lit(0).alias("cube"), F.concat(F.lit(shared_start), suffix).alias("name")
    )
    candidates_df = spelling.find_candidate_names(
        names_df,
        names_df.toDF("cube", "place_name"),
        "cube",
        2,
        SMALL_DENSITY_THRESHOLD,
    )
    assert count <= candidates_df.distinct().count() < 5 * count


@pytest.mark.parametrize("crowd", [3, 1000])
def test_find_similar_names_matches_brute_force(spark, crowd):
    rng = random.Random(3)
    name_rows = (
        {"cube": "c", "name": "".join(rng.choices("abé", k=rng.randint(1, 9)))}
        for _ in range(400)
    )
    names_df = create_settings_table(
        spark, name_rows, struct_of(cube=TEXT, name=TEXT)
    ).distinct()
    places_df = names_df.toDF("cube", "place_name")
    expected_df = (
        names_df.join(places_df, "cube")
        .select("*", spelling.name_edit_distance(2))
        .filter("name_distance >= 0")
    )
    assert_same_rows(
        spelling.find_similar_names(names_df, places_df, "cube", 2, crowd), expected_df
    )


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(f"c{n + 1:04d}", f"c{n:04d}") for n in range(1500)]
    star = [("hub", f"a{n:03d}") for n in range(500)]
    degenerate_edges = [
        ("x", "y"),
        ("y", "x"),
        ("x", "y"),
        ("alone", "alone"),
        ("unlinked", None),
    ]
    edges_df = create_settings_table(
        spark,
        ({"a": a, "b": b} for a, b in chain + star + degenerate_edges),
        struct_of(a=TEXT, b=TEXT),
    )

    sizes_df = connected_components(edges_df).groupBy("component").count()

    assert values(sizes_df, "component", "count") == [
        ("a000", 501),
        ("c0000", 1501),
        ("x", 2),
    ]


def test_border_point_joins_lowest_district_id_without_merging_districts(spark):
    metres_north = {
        "z1": 0,
        "z2": 10,
        "z3": 20,
        "z4": 80,
        "border": 175,
        "a4": 270,
        "a3": 330,
        "a2": 340,
        "a1": 350,
    }
    rows = [
        make_listing(place_id, latitude=metres / 111_195, longitude=0.0)
        for place_id, metres in metres_north.items()
    ]
    districts_df = neighbours.dining_districts(
        make_table(spark, "raw_restaurants", rows)
    )
    assert values(
        districts_df.filter("place_id IN ('border', 'z4')"),
        "role",
        "district_id",
        "district_size",
    ) == [
        ("border", "a1", 5),
        ("core", "z1", 4),
    ]
