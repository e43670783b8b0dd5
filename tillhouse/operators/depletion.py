"""Project when a position stocks out, distributing daily demand across time slots along a fixed curve.

``build_depletion_curve`` generates the per-slot projection for audits. ``find_first_stockout_slot`` inverts the same
curve in one expression per position, so the ledger avoids exploding each row into hundreds of slots.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    lit,
    sequence,
    sha2,
    try_divide,
    when,
)

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.operators.inventory import SAFETY_STOCK

HOURS_PER_DAY = 24
# Stock exactly at the safety level counts as a stockout, regardless of floating-point rounding.
TOLERANCE = 1e-9
# Hourly demand is PEAK_LIFT * cos^4 + BASE_DEMAND, scaled to a mean of 1.
PEAK_LIFT = 1.85
BASE_DEMAND = 0.15


@dataclass(frozen=True)
class DemandModel:
    """Intraday demand distribution, with equal peaks at ``peak_hour`` and twelve hours from it."""

    slot_minutes: int = 5
    horizon_days: int = 1
    peak_hour: int = 17
    safety_stock: int = SAFETY_STOCK

    def __post_init__(self) -> None:
        if self.slot_minutes < 1 or 60 % self.slot_minutes:
            raise ValueError(
                f"an hour can't be cut into slots of {self.slot_minutes} minutes"
            )
        if self.horizon_days < 1:
            raise ValueError(
                f"the horizon must be at least one day, got {self.horizon_days}"
            )

    @property
    def slots_per_hour(self) -> int:
        return 60 // self.slot_minutes

    @property
    def slot_count(self) -> int:
        return self.horizon_days * HOURS_PER_DAY * self.slots_per_hour

    @property
    def hour_shares(self) -> list[float]:
        """Each hour's share of daily demand."""
        angles = (
            (hour - self.peak_hour) * math.pi / 12 for hour in range(HOURS_PER_DAY)
        )
        weights = [PEAK_LIFT * math.cos(angle) ** 4 + BASE_DEMAND for angle in angles]
        return [weight / math.fsum(weights) for weight in weights]

    @property
    def shares_before_hour(self) -> list[float]:
        """Cumulative share of daily demand at the start of each hour."""
        return list(accumulate(self.hour_shares[:-1], initial=0.0))


def _lookup_by_hour(values: list[float], hour: Column) -> Column:
    return get(expr(f"array({', '.join(f'{value!r}D' for value in values)})"), hour)


def expand_slots(positions: DataFrame, model: DemandModel) -> DataFrame:
    """Explode each position into one row per ``slot`` in the horizon, with the slot's ``hour`` of the day."""
    slots = positions.withColumn(
        "slot", explode(sequence(lit(0), lit(model.slot_count - 1)))
    )
    return slots.withColumn(
        "hour", (floor(col("slot") / model.slots_per_hour) % HOURS_PER_DAY).cast("int")
    )


def add_slot_demand(slots: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``slot_demand``, which sums to ``daily_units`` over a day."""
    slot_share = _lookup_by_hour(model.hour_shares, col("hour")) / model.slots_per_hour
    return slots.withColumn("slot_demand", col("daily_units") * slot_share)


def project_depletion(slots: DataFrame, model: DemandModel) -> DataFrame:
    """Add cumulative demand (``burned``), ``projected_on_hand`` and ``is_out`` as of the end of each slot.

    All positions share one curve, so the running total is a lookup and needs neither a sort nor a window.
    """
    slot, hour = col("slot"), col("hour")
    whole_days = floor(slot / (HOURS_PER_DAY * model.slots_per_hour))
    hour_fraction = (slot % model.slots_per_hour + 1) / model.slots_per_hour
    cumulative_share = (
        whole_days
        + _lookup_by_hour(model.shares_before_hour, hour)
        + _lookup_by_hour(model.hour_shares, hour) * hour_fraction
    )
    remaining_stock = col("on_hand") - col("burned")
    return (
        slots.withColumn("burned", col("daily_units") * cumulative_share)
        .withColumn(
            "projected_on_hand",
            when(remaining_stock < TOLERANCE, 0.0).otherwise(remaining_stock),
        )
        .withColumn(
            "is_out", col("projected_on_hand") <= model.safety_stock + TOLERANCE
        )
    )


def audit_hash(passes: int = 1) -> Column:
    """Hash ``date~store~item|slot`` with SHA-256 ``passes`` times, appending the pass number each time."""
    day = col("business_date").cast("string")
    digest = concat(
        day,
        lit("~"),
        "store_id",
        lit("~"),
        "item_id",
        lit("|"),
        col("slot").cast("string"),
    )
    for pass_number in range(passes):
        digest = sha2(concat(digest, lit(f"#s{pass_number}")), 256)
    return digest


def build_depletion_curve(
    grid: DataFrame, model: DemandModel, hash_passes: int = 1
) -> DataFrame:
    """Return the demand, remaining stock and audit hash for each grid row and slot."""
    slots = project_depletion(add_slot_demand(expand_slots(grid, model), model), model)
    return slots.withColumn("audit_hash", audit_hash(hash_passes))


def _build_hour_search_sql(
    share_column: str, boundaries: list[float], low: int, high: int
) -> str:
    """Build an unrolled binary search in SQL for the hour in which a cumulative share of daily demand is reached."""
    if low == high:
        return str(low)
    mid = (low + high + 1) // 2
    left_sql = _build_hour_search_sql(share_column, boundaries, low, mid - 1)
    right_sql = _build_hour_search_sql(share_column, boundaries, mid, high)
    return f"if({share_column} <= {boundaries[mid]!r}D, {left_sql}, {right_sql})"


def find_first_stockout_slot(grid: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``out_slot``: the first slot that ends at or below safety stock, or null if none in the horizon does."""
    available_stock = col("on_hand") - model.safety_stock - TOLERANCE
    cover_days = col("_days")
    share = col("_share")
    hour = col("_hour")
    hour_fraction = (
        share - _lookup_by_hour(model.shares_before_hour, hour)
    ) / _lookup_by_hour(model.hour_shares, hour)
    hour_start_slot = (floor(cover_days) * HOURS_PER_DAY + hour) * model.slots_per_hour
    slot = hour_start_slot + ceil(hour_fraction * model.slots_per_hour) - 1
    return (
        grid.withColumn("_days", try_divide(available_stock, "daily_units"))
        .withColumn("_share", cover_days - floor(cover_days))
        .withColumn(
            "_hour",
            expr(
                _build_hour_search_sql(
                    "_share", model.shares_before_hour, 0, HOURS_PER_DAY - 1
                )
            ),
        )
        .withColumn(
            "out_slot",
            evaluate_once(
                when(available_stock <= 0, 0).when(
                    cover_days <= model.horizon_days, slot
                )
            ),
        )
        .drop("_days", "_share", "_hour")
    )
