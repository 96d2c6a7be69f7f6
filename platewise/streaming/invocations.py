"""Monitor scheduled functions by streaming their invocation logs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platewise.operators import monitoring
from platewise.sources.warehouse import Warehouse
from platewise.streaming.runner import deduplicate_by_key, start_stream


def _deduplicate_invocations(invocations: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        invocations.select(
            "invocation_id", "function_name", "ts", "is_error", "duration"
        ),
        "invocation_id",
    )


def track_run_metrics(
    invocations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates invocations and upserts metrics for five-minute windows."""
    metrics = monitoring.run_metrics(_deduplicate_invocations(invocations))
    return start_stream(
        metrics,
        warehouse,
        "run_metrics",
        warehouse.table("run_metrics").upsert,
        every,
        "update",
    )


def run_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the current run metrics."""
    return warehouse.read("run_metrics")


def track_errors(
    invocations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts error slots. Bursts are not stored because a late error can merge two of them."""
    slots = monitoring.error_slots(
        _deduplicate_invocations(invocations.filter("is_error"))
    )
    return start_stream(
        slots,
        warehouse,
        "error_slots",
        warehouse.table("error_slots").upsert,
        every,
        "update",
    )


def error_bursts(warehouse: Warehouse) -> DataFrame:
    """Compute error bursts from the stored error slots."""
    return monitoring.error_bursts(warehouse.read("error_slots"))
