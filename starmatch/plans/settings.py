"""Spark configuration thresholds for choosing between equivalent plans. None of them affects query results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

MIN_TASKS = 2
MAX_TASKS = 100_000
# Below this many rows, the overhead of another task outweighs the benefit.
_MIN_TASK_ROWS = 20_000


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return this setting's value in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# A key with more input or output rows than this is split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.starmatch.hotKeyRows", 1_000_000)
# Target number of output rows per task for joins that multiply their input.
TASK_ROWS = Setting("spark.starmatch.taskRows", 4_000_000)
# A user, business or bucket with more entries than this is a hub: its entries are not paired with one another.
HUB_DEGREE = Setting("spark.starmatch.hubDegree", 1_000)
# A lookup table with at most this many narrow rows is broadcast instead of shuffled.
BROADCAST_ROWS = Setting("spark.starmatch.broadcastRows", 500_000)


def task_count(df: DataFrame, num_rows: float) -> int:
    """Return the number of tasks for processing ``num_rows`` rows: enough to use every core and keep tasks small."""
    usable_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, num_rows / _MIN_TASK_ROWS
    )
    return min(
        MAX_TASKS, math.ceil(max(MIN_TASKS, usable_cores, num_rows / TASK_ROWS.of(df)))
    )
