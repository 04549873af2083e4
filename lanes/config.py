"""Service rules, snapshot time and storage locations shared by every job."""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Snapshot time of the consignment data: "now" for open consignments and live views.
SNAPSHOT = dt.datetime(2026, 9, 30, 18, 0)

# Spark setting naming the shared folder where jobs write tables, models and stream state.
WORK_DIR_CONF = "spark.lanes.workDir"


@dataclasses.dataclass(frozen=True)
class Rules:
    """Configurable service rules; stored overrides are merged onto these defaults."""

    default_target_days: int = 5
    default_target_pct: float = 90.0
    hub_receipt_target_hours: float = 24.0
    hub_dispatch_target_hours: float = 12.0
    min_route_volume: int = 30
    min_stage_excess_hours: float = 2.0
    min_stage_excess_pct: float = 20.0
    suggest_weeks_window: int = 8
    suggest_weeks_below: int = 4

    @classmethod
    def names(cls) -> list[str]:
        return [f.name for f in dataclasses.fields(cls)]

    def with_values(self, values: dict[str, float]) -> "Rules":
        """Return a copy with known names replaced, each cast to the default's type."""
        kwargs = {}
        for f in dataclasses.fields(self):
            if f.name in values and values[f.name] is not None:
                kwargs[f.name] = type(getattr(self, f.name))(values[f.name])
        return dataclasses.replace(self, **kwargs)


DEFAULT_RULES = Rules()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables: ``spark.lanes.workDir``, else the checkpoint folder.

    On a cluster both point at shared storage and one of them must be set; only a
    local-mode session without either gets a fresh temporary folder.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/lanes"
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage: give it a fresh local folder.
        local = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(WORK_DIR_CONF, local)
        return local
    raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder for written tables")


def new_version_path(spark: SparkSession, table: str) -> str:
    """A fresh, never-used folder for a new version of ``table``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{table}/v={stamp}-{uuid.uuid4().hex[:8]}"
