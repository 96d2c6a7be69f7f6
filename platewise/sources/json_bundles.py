"""Build, write and read JSON bundles: one nested document per collection run.

Array sizes are bounded by the run's place limit, regardless of how many responses were ingested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from platewise.functions.text import list_length, or_default
from platewise.schemas import (
    BUSINESS,
    BUSINESS_REVIEW,
    LONG,
    PLACE,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from platewise.sources.files import read_lines
from platewise.sources.folders import file_location, snapshot_name, write_files
from platewise.sources.responses import RUN_KEY

BUNDLE_ENTITY = "data_complete"
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

METADATA_SCHEMA = struct_of(
    city=TEXT,
    country=TEXT,
    collection_date=TIMESTAMP,
    total_restaurants=LONG,
    total_reviews=LONG,
    api_source=TEXT,
)
PLACE_BUNDLE_SCHEMA = struct_of(metadata=METADATA_SCHEMA, restaurants=ArrayType(PLACE))
BUSINESS_BUNDLE_SCHEMA = struct_of(
    metadata=METADATA_SCHEMA,
    restaurants=ArrayType(BUSINESS),
    reviews=ArrayType(
        StructType([*BUSINESS_REVIEW, *struct_of(business_id=TEXT, business_name=TEXT)])
    ),
)


def _build_bundles(
    restaurants: DataFrame,
    responses: DataFrame,
    entry: Column,
    reviews_col: str,
    api_source: str | None,
) -> DataFrame:
    """Aggregate restaurants into one row per run, with `metadata` and `entries` ordered by `seq`."""
    countries = responses.groupBy(*RUN_KEY).agg(F.min("country").alias("country"))
    runs = restaurants.groupBy(*RUN_KEY).agg(
        F.sort_array(F.collect_list(F.struct("seq", entry.alias("entry"))))[
            "entry"
        ].alias("entries"),
        F.count("*").alias("total_restaurants"),
        F.sum(list_length(reviews_col)).alias("total_reviews"),
    )
    metadata = F.struct(
        "city",
        "country",
        F.col("snapshot_ts").alias("collection_date"),
        "total_restaurants",
        "total_reviews",
        F.lit(api_source).cast("string").alias("api_source"),
    )
    return runs.join(countries, list(RUN_KEY)).select(
        metadata.alias("metadata"), "entries"
    )


def build_place_bundles(
    places: DataFrame, responses: DataFrame, api_source: str
) -> DataFrame:
    """Build one bundle per run of the place source, with reviews nested under each place."""
    runs = _build_bundles(
        places, responses, F.col("place"), "place.reviews", api_source
    )
    return runs.withColumnRenamed("entries", "restaurants")


def build_business_bundles(businesses: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one bundle per run of the business source, with top-level reviews tagged by business ID and name."""
    enriched_reviews = F.transform(
        F.coalesce("reviews", F.array()),
        lambda review: review.withField("business_id", F.col("business.id")).withField(
            "business_name", F.col("business.name")
        ),
    )
    runs = _build_bundles(
        businesses,
        responses,
        F.struct("business", enriched_reviews.alias("reviews")),
        "reviews",
        None,
    )
    return runs.select(
        "metadata",
        F.col("entries.business").alias("restaurants"),
        F.flatten("entries.reviews").alias("reviews"),
    )


def _bundle_path_columns() -> tuple[Column, Column]:
    return F.col("metadata.city"), snapshot_name(
        BUNDLE_ENTITY, None, F.col("metadata.collection_date"), "json"
    )


def write_json_bundles(bundles: DataFrame, root: str) -> None:
    """Write each bundle to its city's folder as `data_complete_<timestamp>.json`, in unescaped UTF-8."""
    write_files(
        bundles,
        root,
        *_bundle_path_columns(),
        bundles.columns,
        format="json",
        **JSON_OPTIONS,
    )


def read_json_bundles(runs: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Read only the bundles under `root` identified by the `metadata` in `runs`. A malformed bundle fails the read."""
    documents = read_lines(
        runs.select(file_location(runs.sparkSession, root, *_bundle_path_columns()))
    )
    return documents.select(
        F.inline(
            F.array(F.from_json("line", schema, {**JSON_OPTIONS, "mode": "FAILFAST"}))
        )
    )


def summarize_collections(bundles: DataFrame) -> DataFrame:
    """Return one row per bundle with its metadata and its restaurant names in order, delimited by `|`."""
    restaurant_names = or_default(
        F.array_join("restaurants.name", "|", null_replacement=""), ""
    )
    metadata_fields = (
        "city",
        "collection_date",
        "country",
        "total_restaurants",
        "total_reviews",
        "api_source",
    )
    return bundles.select(
        *(f"metadata.{name}" for name in metadata_fields),
        restaurant_names.alias("restaurant_names"),
    )
