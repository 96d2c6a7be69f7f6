"""Run suites of data quality checks and report failure counts or failing records."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from platewise.functions.text import fingerprint
from platewise.operators import quality
from platewise.operators.keyed import is_broadcastable, skew_safe_join, union_batches
from platewise.schemas import BOOLEAN, LONG, TEXT, struct_of
from platewise.sources.storage import checkpoint
from platewise.sources.tables import create_settings_table

Tables = Mapping[str, DataFrame]

# Row checks evaluate each row independently. Value checks count failures per distinct value rather than per row.
ROW_CHECK_KINDS = ("not_null", "between")
VALUE_CHECK_KINDS = ("unique", "unique_combination", "accepted_values")
CHECK_KINDS = (*ROW_CHECK_KINDS, *VALUE_CHECK_KINDS, "relationship", "integer_type")

CHECK_ENTRY_SCHEMA = struct_of(check=TEXT, digest=BinaryType(), in_parent=BOOLEAN)
FAILURE_SCHEMA = struct_of(
    check=TEXT, place_id=TEXT, restaurant_name=TEXT, n_rows=LONG, record=TEXT
)


@dataclass(frozen=True)
class Check:
    """A data quality rule for one table.

    `column` is a column name, or several joined by `+` for `unique_combination`. `arguments` are the two bounds
    of `between`, the values of `accepted_values`, or the parent table and column of `relationship`.
    """

    table: str
    kind: str
    column: str
    arguments: Sequence = ()

    def __post_init__(self) -> None:
        if self.kind not in CHECK_KINDS:
            raise ValueError(
                f"Unknown kind of check {self.kind!r}; choose from {', '.join(CHECK_KINDS)}"
            )
        if self.kind in ("between", "relationship") and len(self.arguments) != 2:
            raise ValueError(f"{self.name} takes two arguments")
        if self.kind != "unique_combination" and len(self.columns) > 1:
            raise ValueError(f"{self.name} takes one column")

    @property
    def name(self) -> str:
        """What identifies the check in its suite, as in `stg_reviews.not_null.place_id`."""
        return f"{self.table}.{self.kind}.{self.column}"

    @property
    def columns(self) -> list[str]:
        """The checked columns."""
        return self.column.split("+")

    @property
    def tables(self) -> list[str]:
        """The tables that the check reads."""
        return (
            [self.table, self.arguments[0]]
            if self.kind == "relationship"
            else [self.table]
        )


def load_suite(path: str) -> list[Check]:
    """Read checks from a JSON list of objects with `table`, `kind`, `column` and optional `arguments`."""
    return [
        Check(**entry) for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _get_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _deduplicate_checks(suite: Sequence[Check]) -> list[Check]:
    """Deduplicate checks by name, keeping the last. A duplicate check would count every value twice."""
    return list({check.name: check for check in suite}.values())


def _split_check_name() -> list[Column]:
    parts = F.split("check", r"\.", 3)
    return [
        parts[index].alias(name)
        for index, name in enumerate(("table_name", "check_name", "column_name"))
    ]


def _check_predicate(check: Check) -> Column:
    """Build a predicate that matches failing rows, or candidate rows if the result depends on other rows."""
    if check.kind == "unique_combination":
        return F.lit(True)
    if check.kind == "not_null":
        return F.isnull(check.column)
    if check.kind == "between":
        return quality.is_out_of_range(check.column, *check.arguments)
    if check.kind == "accepted_values":
        return quality.is_unaccepted_value(check.column, check.arguments)
    return F.isnotnull(check.column)


def _build_check_entry(check: Check, in_parent: bool = False) -> Column:
    """Build a row's check entry, or null if not applicable. Values are hashed to keep raw text out of shuffle keys."""
    columns = [check.arguments[1]] if in_parent else check.columns
    digest = (
        F.lit(None).cast("binary")
        if check.kind in ROW_CHECK_KINDS
        else fingerprint(*columns)
    )
    entry = F.struct(
        F.lit(check.name).alias("check"),
        digest.alias("digest"),
        F.lit(in_parent).alias("in_parent"),
    )
    return entry if in_parent else F.when(_check_predicate(check), entry)


def _find_violations(tables: Tables, suite: Sequence[Check]) -> DataFrame:
    """Return one row per `check` and failing value `digest`, with its `n_rows` and `failures` counts.

    Each table is scanned once for all its checks, and the scans are unioned into a single aggregation.
    """
    scans = [create_settings_table(_get_session(tables), [], CHECK_ENTRY_SCHEMA)]
    for table, df in tables.items():
        entries = [
            _build_check_entry(check)
            for check in suite
            if check.table == table and check.kind != "integer_type"
        ]
        parent_entries = [
            _build_check_entry(check, in_parent=True)
            for check in suite
            if check.tables[1:] == [table]
        ]
        if entries or parent_entries:
            scans.append(
                df.select(F.inline(F.array(*entries, *parent_entries))).filter(
                    F.isnotnull("check")
                )
            )

    def has_kind(*kinds: str) -> Column:
        return F.col("check").isin(
            [check.name for check in suite if check.kind in kinds]
        )

    n_rows = F.col("n_rows")
    return (
        union_batches(scans)
        .groupBy("check", "digest")
        .agg(F.count("*").alias("n_rows"), F.bool_or("in_parent").alias("in_parent"))
        .filter(
            ~F.col("in_parent")
            & (~has_kind("unique", "unique_combination") | (n_rows > 1))
        )
        .select(
            "check",
            "digest",
            n_rows,
            F.when(has_kind(*VALUE_CHECK_KINDS), 1).otherwise(n_rows).alias("failures"),
        )
    )


def _has_type_mismatch(df: DataFrame, check: Check) -> bool:
    return check.kind == "integer_type" and not quality.check_integer_type(
        df, check.column
    )


def _build_report(initial_counts: Mapping[str, int], counts: DataFrame) -> DataFrame:
    """Sum `failures` per `check`, starting from each check's value in `initial_counts`."""
    initial_rows = (
        {"check": name, "failures": count} for name, count in initial_counts.items()
    )
    total = F.sum("failures")
    return (
        union_batches(
            [
                create_settings_table(
                    counts.sparkSession,
                    initial_rows,
                    struct_of(check=TEXT, failures=LONG),
                ),
                counts,
            ]
        )
        .groupBy("check")
        .agg(
            total.alias("failures"),
            F.when(total == 0, "pass").otherwise("fail").alias("status"),
        )
        .select(*_split_check_name(), "failures", "status")
    )


def quality_report(tables: Tables, suite: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its `failures` count and `status`."""
    type_failure_counts = {
        check.name: int(_has_type_mismatch(tables[check.table], check))
        for check in suite
    }
    return _build_report(
        type_failure_counts,
        _find_violations(tables, _deduplicate_checks(suite)).select(
            "check", "failures"
        ),
    )


def _find_failing_rows(
    df: DataFrame, checks: Sequence[Check], violations: DataFrame
) -> DataFrame:
    """Join each source row, as the struct `row`, to its violations of the given checks."""
    entries = df.select(
        F.struct("*").alias("row"), F.inline(F.array(*map(_build_check_entry, checks)))
    )
    check_violations = violations.filter(
        F.col("check").isin([check.name for check in checks])
    )
    # Spark underestimates the size of the entries from their few compressed source columns. Without a join hint it
    # would broadcast them, collecting several copies of the whole table.
    check_violations = check_violations.hint(
        "broadcast" if is_broadcastable(check_violations) else "merge"
    )
    return skew_safe_join(
        entries.filter(F.isnotnull("check")),
        check_violations,
        ["check", "digest"],
        "inner",
        nulls_match=True,
    )


def _project_failure_columns(columns: Sequence[str]) -> Column:
    """Project the given columns of a failing row into the struct schema shared by all checks."""
    fields = {name: F.col("row")[name].alias(name) for name in columns}
    identifiers = (
        fields.get(name, F.lit(None)).cast(TEXT).alias(name)
        for name in ("place_id", "restaurant_name")
    )
    return F.struct(
        *identifiers,
        F.to_json(F.struct(*fields.values()), {"ignoreNullFields": "false"}).alias(
            "record"
        ),
    )


def _table_failures(
    df: DataFrame, checks: Sequence[Check], violations: DataFrame
) -> Iterator[DataFrame]:
    """Yield a table's failures, using one scan for failing rows and one for distinct failing values."""
    if row_checks := [
        check for check in checks if check.kind in (*ROW_CHECK_KINDS, "relationship")
    ]:
        details = _project_failure_columns(df.columns).alias("shown")
        yield _find_failing_rows(df, row_checks, violations).select(
            "check", F.lit(1).alias("n_rows"), details
        )
    if value_checks := [check for check in checks if check.kind in VALUE_CHECK_KINDS]:
        details = F.coalesce(
            *(
                F.when(
                    F.col("check") == check.name,
                    _project_failure_columns(check.columns),
                )
                for check in value_checks
            )
        )
        failing_values = _find_failing_rows(df, value_checks, violations).select(
            "check", "digest", "n_rows", details.alias("shown")
        )
        yield failing_values.dropDuplicates(["check", "digest"])


def failures(tables: Tables, suite: Sequence[Check]) -> DataFrame:
    """Return one row per failure counted by `quality_report`, with the failing row or value as JSON.

    Violations are identified by digest first, so full contents are fetched only for failing records.
    """
    suite = _deduplicate_checks(suite)
    violations = checkpoint(_find_violations(tables, suite))
    failing_names = {
        row.check for row in violations.select("check").distinct().collect()
    }
    failing_checks = [check for check in suite if check.name in failing_names]
    type_failures = (
        {
            "check": check.name,
            "n_rows": 1,
            "record": tables[check.table].schema[check.column].json(),
        }
        for check in suite
        if _has_type_mismatch(tables[check.table], check)
    )
    failure_dfs = (
        failure_df.select("check", "n_rows", "shown.*")
        for table, df in tables.items()
        for failure_df in _table_failures(
            df, [check for check in failing_checks if check.table == table], violations
        )
    )
    all_failures = union_batches(
        [
            create_settings_table(_get_session(tables), type_failures, FAILURE_SCHEMA),
            *failure_dfs,
        ]
    )
    return all_failures.select(*_split_check_name(), *FAILURE_SCHEMA.names)


def report_from_failures(
    stored_failures: DataFrame, suite: Sequence[Check]
) -> DataFrame:
    """Build the quality report from stored `failures` output without rescanning the tables."""
    counts = stored_failures.select("check", F.lit(1).alias("failures"))
    return _build_report({check.name: 0 for check in suite}, counts)
