"""Status tracking for multi-step pipeline runs."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.times import utc_now
from platewise.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, struct_of
from platewise.sources.tables import create_settings_table
from platewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_STATUS_SCHEMA = struct_of(
    run_id=TEXT,
    job=TEXT,
    started_at=TIMESTAMP,
    step_no=INT,
    step=TEXT,
    status=TEXT,
    amount=LONG,
    overall_status=TEXT,
    duration_seconds=DOUBLE,
    error=TEXT,
)


@dataclass
class Step:
    """The result of one step. Its status is `skipped` until it starts, then `success`, `warning` or `failed`."""

    step_no: int
    step: str
    status: str = "skipped"
    amount: int | None = None
    duration_seconds: float = 0.0
    error: str | None = None


class RunRecord:
    """Context manager that times a run's steps and appends them to `run_status` on exit, even after an error."""

    def __init__(self, warehouse: Warehouse, job: str, step_names: Sequence[str]):
        self.succeeded = True
        self._warehouse = warehouse
        self._run = {"run_id": uuid4().hex, "job": job, "started_at": utc_now()}
        self._steps = {
            name: Step(step_no, name)
            for step_no, name in enumerate(step_names, start=1)
        }

    def __enter__(self) -> "RunRecord":
        return self

    def __exit__(self, kind, error, traceback) -> None:
        self.succeeded = self.succeeded and error is None
        run_metadata = {
            **self._run,
            "overall_status": "SUCCESS" if self.succeeded else "FAILED",
        }
        rows = ({**run_metadata, **asdict(step)} for step in self._steps.values())
        self._warehouse.table("run_status").append(
            create_settings_table(
                self._warehouse.spark, rows, RUN_STATUS_SCHEMA
            ).coalesce(1)
        )

    @contextmanager
    def step(self, name: str, advisory: bool = False) -> Iterator[Step]:
        """Track a step. An exception aborts the run, or is only recorded as a warning if the step is `advisory`."""
        step = self._steps[name]
        start_time = time.monotonic()
        step.status = "success"
        try:
            yield step
        except Exception as error:
            step.status, step.error = "warning" if advisory else "failed", str(error)
            if not advisory:
                raise
            log.exception("Step %s could not be carried out", name)
        finally:
            step.duration_seconds = time.monotonic() - start_time
            log.info(
                "Step %s: %s after %.1f s", name, step.status, step.duration_seconds
            )

    def rows(self) -> DataFrame:
        """Return this run's rows from `run_status`, one per step."""
        return self._warehouse.read("run_status").filter(
            F.col("run_id") == self._run["run_id"]
        )
