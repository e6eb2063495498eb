"""Shared migration infrastructure: load modes, durable step checkpoints and the audit table."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame

from starloom.operators.merge import insert_missing, resolve_stored_keys
from starloom.sources.folders import Folder
from starloom.sources.tables import Table
from starloom.sources.warehouse import TableExistsError, Warehouse

AUDIT_TABLE = "load_audit"

_LOADS = "_loads"
_log = logging.getLogger(__name__)


class Mode(StrEnum):
    """How a load handles existing data in the warehouse."""

    CREATE = "create"
    """Fail if a staging table exists or a target table is not empty."""
    APPEND = "append"
    """Keep existing rows and keys unchanged, and insert new dimension and fact rows."""
    OVERWRITE = "overwrite"
    """Replace the content of every table."""
    RESUME = "resume"
    """Resume the latest load in its original mode, skipping completed steps."""


class StepFailed(RuntimeError):
    """Raised when a load fails at `step`. The original error is chained as the cause."""

    def __init__(self, step: str, cause: Exception) -> None:
        super().__init__(f"Step {step} failed: {cause}")
        self.step = step


class Load:
    """A single warehouse load. Each completed step writes a small JSON file to `checkpoint_dir`.

    Steps take a callable that builds their DataFrame, so a skipped step never reads its input. No
    new step starts after a failure.
    """

    def __init__(
        self, warehouse: Warehouse, mode: Mode, checkpoint_dir: Folder, resumed: bool
    ) -> None:
        self.warehouse = warehouse
        self.mode = mode
        self._record = checkpoint_dir
        self._resumed = resumed
        self._failures: list[tuple[str, Exception]] = []
        self.finished = {name.removesuffix(".json") for name in checkpoint_dir.names()}

    @classmethod
    def begin(
        cls,
        warehouse: Warehouse,
        mode: Mode | str = Mode.CREATE,
        *,
        staging: Sequence[str] = (),
        targets: Sequence[Table] = (),
    ) -> "Load":
        """Validate the tables against `mode` before anything is written, and define the targets."""
        mode = Mode(mode)
        load = cls.latest(warehouse) if mode is Mode.RESUME else None
        if load is None:
            if mode in (Mode.CREATE, Mode.RESUME):
                mode = Mode.CREATE
                _raise_if_already_loaded(warehouse, staging, targets)
            loads_dir = warehouse.folder.child(_LOADS)
            checkpoint_dir = loads_dir.child(
                f"{loads_dir.size() + 1:06d}-{mode}"
            ).make()
            load = cls(warehouse, mode, checkpoint_dir, resumed=False)
        for table in targets:
            warehouse.define(table)
        return load

    @classmethod
    def latest(cls, warehouse: Warehouse) -> "Load | None":
        """Return the most recently started load, whether or not it completed."""
        loads_dir = warehouse.folder.child(_LOADS)
        load_names = loads_dir.names()
        if not load_names:
            return None
        mode = Mode(load_names[-1].partition("-")[2])
        return cls(warehouse, mode, loads_dir.child(load_names[-1]), resumed=True)

    def step(
        self, name: str, write: Callable[[], int], *, audited: bool = True
    ) -> None:
        """Run `write`, which returns its row count, unless this load already completed the step."""
        if name in self.finished:
            _log.info("%s is already complete", name)
            return
        self._stop_if_failed()
        start_time = time.monotonic()
        try:
            row_count = write()
        except Exception as error:
            self._failures.append((name, error))
            self._stop_if_failed()
        seconds = time.monotonic() - start_time
        entry = {
            "step": name,
            "audited": audited,
            "row_count": row_count,
            "seconds": seconds,
        }
        self._record.write_text(f"{name}.json", json.dumps(entry))
        self.finished.add(name)
        _log.info("%s: %d rows in %.1f s", name, row_count, seconds)

    def stage(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Write this load's version of a staging table, and return it."""
        create_only = self.mode is Mode.CREATE and not self._resumed
        write_table = self.warehouse.create if create_only else self.warehouse.replace
        self.step(name, lambda: write_table(name, build_df()))
        return self.warehouse.read(name)

    def fill(
        self, table: Table, build_df: Callable[[], DataFrame], *parents: Table
    ) -> DataFrame:
        """Write rows with surrogate keys to a target table, and return the table's contents.

        Foreign keys to `parents` are derived. In append mode, the stored keys replace them.
        """

        def write() -> int:
            new_df = build_df()
            if self.mode is not Mode.APPEND:
                return self.warehouse.replace(table.name, new_df)
            for parent in parents:
                new_df = resolve_stored_keys(
                    new_df, parent, self.warehouse.read(parent.name)
                )
            return insert_missing(self.warehouse, table, new_df)

        self.step(table.name, write)
        return self.warehouse.read(table.name)

    def store_audit(self) -> None:
        """Write this load's row count and duration for each table to `AUDIT_TABLE`."""

        def write() -> int:
            schema = "step string, audited boolean, row_count bigint, seconds double"
            steps_df = self.warehouse.spark.read.json(self._record.path, schema).filter(
                "audited"
            )
            audit_df = steps_df.selectExpr("step AS table_name", "row_count", "seconds")
            return self.warehouse.replace(AUDIT_TABLE, audit_df.coalesce(1))

        self.step(AUDIT_TABLE, write, audited=False)

    def _stop_if_failed(self) -> None:
        """Raise the first failure; later ones only come from cancelled concurrent steps."""
        if self._failures:
            step, cause = self._failures[0]
            raise StepFailed(step, cause) from cause


def _raise_if_already_loaded(
    warehouse: Warehouse, staging: Sequence[str], targets: Sequence[Table]
) -> None:
    conflicting_tables = [name for name in staging if warehouse.exists(name)]
    conflicting_tables += [
        table.name for table in targets if warehouse.is_filled(table.name)
    ]
    if conflicting_tables:
        raise TableExistsError(
            f"{warehouse.database} already holds {', '.join(conflicting_tables)};"
            " load with mode append, overwrite or resume"
        )
