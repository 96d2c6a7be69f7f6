"""List, select and write collector output files, stored in one folder per city across all runs.

Two layouts are supported and can coexist:

    Lyon/reviews_standard_20240701_080000.csv                            single file
    folder=Lyon/file=reviews_standard_20240701_080000.csv/part-*.csv     the same file as partitioned Spark output

A *listing* has one row per logical file, with its `path` (`city/file_name`), `city`, `file_name`,
`modified_at`, `size_bytes` and the `location` to read it from. A *selection* has one row per city, with the
`restaurants` file and the `reviews` file to load and whether the city is `loadable`.
"""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.text import or_default
from platewise.functions.times import EPOCH, timestamp_ntz_literal, run_stamp
from platewise.operators.keyed import broadcast_if_small, skew_safe_join
from platewise.schemas import TEXT, struct_of
from platewise.session import unless_configured
from platewise.sources.files import repartition_files, explode_file_entries, write_lines
from platewise.sources.storage import Folder, checkpoint
from platewise.sources.tables import create_settings_table

ENTITIES = ("restaurants", "reviews")

# Snapshot file families, in order of preference.
FAMILIES = ("diverse", "standard")

# Partition directory naming: the placeholder for an empty value, and the characters that are percent-encoded.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]"""

# Partition columns that identify a row's output file.
FILE_KEY = ("folder", "file")

# Spark's writer stages temporary output under the root, so its writes to the same root must not overlap.
_ROOT_LOCKS: dict[str, Lock] = {}


def snapshot_name(
    entity: str, family: str | None, run_time: Column, extension: str = "csv"
) -> Column:
    """Build a file name like `entity_family_yyyyMMdd_HHmmss.csv`, omitting the family if there is none."""
    prefix = f"{entity}_{family}_" if family else f"{entity}_"
    return F.concat(F.lit(prefix), run_stamp(run_time), F.lit(f".{extension}"))


def write_files(
    df: DataFrame,
    root: str,
    folder: Column,
    file_name: Column,
    columns: Sequence[str],
    order: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Write `columns` under `root`, partitioned by `folder` and `file_name`.

    A large file is split across tasks, each of which sorts its part by `order`. Files become visible once complete
    and overwrite only files of the same name. `options` must specify the format: text, csv or json.
    Calls that write different files can run concurrently, even under the same root.
    """
    df, target = df.withColumns({"folder": folder, "file": file_name}), Folder(
        df.sparkSession, root
    )
    # File creation dominates the cost of small writes, so spread even small datasets across all cores.
    with unless_configured(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"},
    ):
        if not target.address("").startswith("file:"):
            _overwrite_partitions(_rebalance_by_file(df, order), root, columns, options)
            return
        if (
            target.exists()
            and not (existing_files := _find_existing_files(df, root)).isEmpty()
        ):
            existing_files = broadcast_if_small(existing_files)
            overwrite_df, df = (
                skew_safe_join(df, existing_files, FILE_KEY, how, nulls_match=True)
                for how in ("left_semi", "left_anti")
            )
            _overwrite_partitions(
                _rebalance_by_file(overwrite_df, order), root, columns, options
            )
        target.create()
        _create_files(_rebalance_by_file(df, order), root, columns, options)


def _rebalance_by_file(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *FILE_KEY).sortWithinPartitions(*FILE_KEY, *order)


def _find_existing_files(df: DataFrame, root: str) -> DataFrame:
    """Return the file keys in `df` that already exist under `root`."""
    location = file_location(df.sparkSession, root, *map(F.col, FILE_KEY))
    target_files = repartition_files(df.select(*FILE_KEY).distinct()).select(
        "*", location
    )
    return checkpoint(
        explode_file_entries(target_files, must_exist=False)
        .select(*FILE_KEY)
        .distinct()
    )


def _overwrite_partitions(
    df: DataFrame, root: str, columns: Sequence[str], options: dict
) -> None:
    writer = df.select(*FILE_KEY, *columns).write.partitionBy(*FILE_KEY)
    target = Folder(df.sparkSession, root)
    with _ROOT_LOCKS.setdefault(target.address(""), Lock()):
        if target.exists():
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.save(root, **options)


def _create_files(
    df: DataFrame, root: str, columns: Sequence[str], options: dict
) -> None:
    """Write new files to a local or mounted folder directly from tasks, matching Spark's output byte for byte.

    On these file systems, Spark's writer spawns several processes per file to set permissions and moves files serially.
    """
    format_options = {name: str(value) for name, value in options.items()}
    file_format = format_options.pop("format")
    line = (
        columns[0]
        if file_format == "text"
        else {"csv": F.to_csv, "json": F.to_json}[file_format](
            F.struct(*columns), format_options
        )
    )
    lines = df.select(
        file_location(df.sparkSession, root, *map(F.col, FILE_KEY)), line
    ).toDF("location", "line")
    write_lines(
        lines,
        "txt" if file_format == "text" else file_format,
        ",".join(columns) if options.get("header") else None,
    )


def _parse_partition_value(segment: Column) -> Column:
    """Extract the value from a `name=value` path segment and decode Spark's percent-encoding."""
    value = F.url_decode(
        F.replace(F.substring_index(segment, "=", -1), F.lit("+"), F.lit("%2B"))
    )
    return F.when(value == DEFAULT_PARTITION_NAME, "").otherwise(value)


def _escape_partition_value(value: Column) -> Column:
    """Escape a value as Spark does for a `name=value` partition directory."""

    def escape_char(char: Column) -> Column:
        return F.when(
            char.rlike(PARTITION_ESCAPE_PATTERN),
            F.format_string("%%%02X", F.ascii(char)),
        ).otherwise(char)

    escaped = F.array_join(
        F.transform(F.regexp_extract_all(value, F.lit("(?s)."), 0), escape_char), ""
    )
    return (
        F.when(value.rlike(PARTITION_ESCAPE_PATTERN), escaped)
        .when(value != "", value)
        .otherwise(DEFAULT_PARTITION_NAME)
    )


def file_location(
    spark: SparkSession, root: str, folder: Column, file_name: Column
) -> Column:
    """Return the partition path that `write_files` uses for the given file."""
    prefix = F.lit(Folder(spark, root).address("folder="))
    return F.concat(
        prefix,
        _escape_partition_value(folder),
        F.lit("/file="),
        _escape_partition_value(file_name),
    ).alias("location")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the data files under `root`, including empty ones. Listing runs on executors and opens no files."""
    root_df = create_settings_table(
        spark, [{"location": Folder(spark, root).address("")}], struct_of(location=TEXT)
    )
    entries = explode_file_entries(
        repartition_files(
            explode_file_entries(root_df, recursive=False).select("entry.location")
        )
    ).select("entry.*")
    leaf, parent, grandparent = (
        F.split_part("location", F.lit("/"), F.lit(-depth)) for depth in (1, 2, 3)
    )
    is_part_file = grandparent.startswith("folder=") & parent.startswith("file=")
    return (
        entries.groupBy(
            F.when(is_part_file, _parse_partition_value(grandparent))
            .otherwise(parent)
            .alias("city"),
            F.when(is_part_file, _parse_partition_value(parent))
            .otherwise(leaf)
            .alias("file_name"),
            F.when(is_part_file, F.regexp_replace("location", "/[^/]*$", ""))
            .otherwise(entries.location)
            .alias("location"),
        )
        .agg(
            F.max("modified_at").alias("modified_at"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .withColumn("path", F.concat_ws("/", "city", "file_name"))
    )


def unpack_files(archive: DataFrame, root: str) -> DataFrame:
    """Write the `content` of each archived file under `root` and return the file listing.

    The listing preserves the archive's modification times, which most file systems do not let a writer set.
    """
    file_name = F.substring_index("path", "/", -1)
    folder = F.left("path", F.length("path") - F.length(file_name) - 1)
    write_files(archive, root, folder, file_name, ["content"], format="text")
    return archive.drop("content").select(
        "*", file_location(archive.sparkSession, root, folder, file_name)
    )


def _snapshot_candidate(
    listing: DataFrame, entity: str, families: Sequence[str]
) -> Column:
    """Build a file struct that sorts by family rank, then newest first. Null unless it is a snapshot of `entity`."""
    file_name = F.col("file_name")
    family_rank = F.coalesce(
        *(
            F.when(file_name.startswith(f"{entity}_{family}_"), rank)
            for rank, family in enumerate(families)
        )
    )
    candidate = F.struct(
        family_rank.alias("family_rank"),
        F.timestamp_diff(
            "MICROSECOND", "modified_at", timestamp_ntz_literal(EPOCH)
        ).alias("age"),
        file_name,
        "path",
        (
            "location"
            if "location" in listing.columns
            else F.lit(None).cast("string").alias("location")
        ),
    )
    return F.when(family_rank.isNotNull() & file_name.endswith(".csv"), candidate)


def best_choice(choices: DataFrame) -> DataFrame:
    """Merge partial selections, keeping the top-ranked file for each city and entity."""
    selection = choices.groupBy("city").agg(
        *(F.min(entity).alias(entity) for entity in ENTITIES)
    )
    return selection.withColumn(
        "loadable", F.isnotnull("restaurants") & F.isnotnull("reviews")
    )


def latest_snapshot(
    listing: DataFrame, families: Sequence[str] = FAMILIES
) -> DataFrame:
    """Select each entity's file independently per city, by family preference and then latest modification time.

    An older diverse file therefore outranks a newer standard one, and the two files may come from different runs.
    """
    candidates = (
        _snapshot_candidate(listing, entity, families).alias(entity)
        for entity in ENTITIES
    )
    return best_choice(listing.select("city", *candidates))


def _run_suffix(file_name: Column | str) -> Column:
    """Strip the entity prefix from a file name, leaving the family, timestamp and extension."""
    return F.regexp_replace(file_name, "^[^_]*_", "")


def latest_run(listing: DataFrame, family: str = "standard") -> DataFrame:
    """Select both files from each city's latest run, based on the timestamp in the file names.

    Use this when a single job has written many runs at once. A run that found no reviews has no
    reviews file; it is still loadable and does not fall back to an earlier run's reviews.
    """
    runs = listing.groupBy("city", _run_suffix("file_name").alias("run")).agg(
        *(
            F.min(_snapshot_candidate(listing, entity, [family])).alias(entity)
            for entity in ENTITIES
        )
    )
    return (
        runs.filter(F.isnotnull("restaurants"))
        .groupBy("city")
        .agg(F.max_by(F.struct(*ENTITIES), "run").alias("files"))
        .select("city", "files.*", F.lit(True).alias("loadable"))
    )


def get_selected_files(selection: DataFrame, entity: str) -> DataFrame:
    """Return the `city` and `location` of the entity's file for every loadable city that has one."""
    return (
        selection.filter("loadable")
        .select("city", f"{entity}.location")
        .dropna(subset=["location"])
    )


def describe_file_selection(selection: DataFrame) -> DataFrame:
    """Return each city's selected file names and whether both come from the same run (`same_run`)."""
    restaurants_file, reviews_file = (
        F.col(f"{entity}.file_name") for entity in ENTITIES
    )
    return selection.select(
        "city",
        restaurants_file.alias("restaurants_file"),
        reviews_file.alias("reviews_file"),
        "loadable",
        or_default(
            _run_suffix(restaurants_file) == _run_suffix(reviews_file), False
        ).alias("same_run"),
    )
