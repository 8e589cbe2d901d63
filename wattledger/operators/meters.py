"""Gap detection, stuck-meter detection and resampling for each meter's 15-minute time series.

Readings are always aggregated before sorting, so duplicates add no sort cost. A meter's full
history reaches a single task only as aggregates, whose row count is bounded by the time range.
"""

from collections.abc import Callable
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import clock, exact
from wattledger.functions.clock import QUARTER_HOUR
from wattledger.scaling.spans import LagAccessor, merge_spans
from wattledger.sources.schemas import METER_KEYS

SLOTS_PER_DAY = clock.DAY // QUARTER_HOUR
SLOTS_PER_MASK = 63
SLOTS_PER_BLOCK = 8


def pack_quarter_hours(
    readings: DataFrame, aggregate_slot: Callable[[Column], Column], *keys: Column
) -> DataFrame:
    """Aggregate by meter, quarter hour and any extra ``keys``, packed into one row per two-hour block.

    ``aggregate_slot(condition)`` aggregates the readings that match the condition. ``values`` has one
    element per slot, starting at ``first_slot``. Packing reduces the shuffled rows by a factor of eight.
    """
    slot_in_block = F.col("slot") % SLOTS_PER_BLOCK
    return (
        filter_not_null(readings, "building_id")
        .withColumn("slot", clock.time_bucket_index("reading_ts", QUARTER_HOUR))
        .groupBy(
            *METER_KEYS, *keys, (F.col("slot") - slot_in_block).alias("first_slot")
        )
        .agg(
            F.array(
                *[aggregate_slot(slot_in_block == i) for i in range(SLOTS_PER_BLOCK)]
            ).alias("values")
        )
    )


def _slot_offset() -> Column:
    """Return a reading's offset within its quarter hour, which is constant for a meter reporting on schedule."""
    minutes = F.minute("reading_ts") % 15
    seconds = F.date_part(F.lit("SECOND"), "reading_ts")
    return F.make_dt_interval(mins=minutes, secs=seconds).alias("offset")


def _find_contiguous_spans(readings: DataFrame) -> DataFrame:
    """Find each meter's spans of readings that are exactly 15 minutes apart. Spans may overlap.

    Readings with the same offset within their quarter hour share a bitmask, so a meter reporting
    on schedule shuffles only one row per 63 readings.
    """
    slot = clock.time_bucket_index("reading_ts", QUARTER_HOUR)
    masks = (
        filter_not_null(readings, "building_id")
        .withColumn("slot", slot)
        .groupBy(
            *METER_KEYS,
            exact.integer_divide(F.col("slot"), SLOTS_PER_MASK),
            _slot_offset(),
        )
        .agg(
            F.min("reading_ts").alias("earliest"),
            F.bit_or(F.expr(f"shiftleft(1L, int(slot % {SLOTS_PER_MASK}))")).alias(
                "mask"
            ),
        )
    )

    def find_set_bits(mask_expr: str) -> Column:
        positions = F.sequence(F.lit(0), F.lit(SLOTS_PER_MASK - 1))
        return F.filter(
            positions, lambda position: F.getbit(F.expr(mask_expr), position) == 1
        )

    def bit_to_timestamp(position_col: str) -> Column:
        return F.col("earliest") + clock.seconds_interval(
            (F.col(position_col) - F.col("lowest")) * QUARTER_HOUR
        )

    span_bounds = {
        "first": find_set_bits("mask & ~(mask << 1)"),
        "last": find_set_bits("mask & ~(mask >> 1)"),
    }
    lowest_set_bit = F.array_min("first").alias("lowest")
    return (
        masks.withColumns(span_bounds)
        .select(
            *METER_KEYS,
            "earliest",
            lowest_set_bit,
            F.inline(F.arrays_zip("first", "last")),
        )
        .select(
            *METER_KEYS,
            bit_to_timestamp("first").alias("first_ts"),
            bit_to_timestamp("last").alias("last_ts"),
        )
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than 15 minutes between each meter's consecutive readings."""
    gap_start = F.col("last_before")
    gap_end = F.col("first_after")
    preceding_rows = (
        Window.partitionBy(*METER_KEYS)
        .orderBy(gap_end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inclusive_gap_end = gap_end - F.expr("INTERVAL '0.000001' SECOND")
    missing_intervals = exact.integer_divide(
        clock.seconds_between(gap_start, inclusive_gap_end), QUARTER_HOUR
    )
    # Spans that start in the same quarter hour have no gap between them. Merging them leaves at
    # most one row per quarter hour, even for a meter with irregular timestamps.
    return (
        _find_contiguous_spans(readings)
        .groupBy(*METER_KEYS, clock.time_bucket_index("first_ts", QUARTER_HOUR))
        .agg(F.min("first_ts").alias("first_after"), F.max("last_ts").alias("last_ts"))
        .select(
            *METER_KEYS,
            F.max("last_ts").over(preceding_rows).alias("last_before"),
            gap_end,
        )
        .filter(gap_end > gap_start + clock.seconds_interval(QUARTER_HOUR))
        .withColumn("missing_intervals", missing_intervals)
    )


def _find_stuck_candidates(readings: DataFrame) -> DataFrame:
    """Return the latest reading per meter and timestamp if it could be in a run of three or more.

    Such a run has two equal adjacent values within one :func:`pack_quarter_hours` block, and extends at
    most one block beyond a block with such a pair. Null energy is treated as zero, as neither forms a run.
    """

    def latest_energy(in_slot: Column) -> Column:
        return F.max_by(
            F.coalesce("energy_kwh", F.lit(Decimal(0))),
            F.when(in_slot, F.col("reading_id")),
        )

    values = [F.nullifzero(F.col("values")[i]) for i in range(SLOTS_PER_BLOCK)]
    has_repeat = F.greatest(
        *[previous == current for previous, current in pairwise(values)]
    )
    day_window = Window.partitionBy(*METER_KEYS, "day").orderBy("first_slot")
    slot = F.col("first_slot") + F.col("place")
    # The window does not cross day boundaries, so always keep the slots on either side of midnight.
    is_day_boundary = (slot % SLOTS_PER_DAY).isin(0, SLOTS_PER_DAY - 1)
    return (
        pack_quarter_hours(readings, latest_energy, _slot_offset())
        .withColumn("day", exact.integer_divide(F.col("first_slot"), SLOTS_PER_DAY))
        .withColumn(
            "near",
            F.max(has_repeat).over(
                day_window.rangeBetween(-SLOTS_PER_BLOCK, SLOTS_PER_BLOCK)
            ),
        )
        .select("*", F.posexplode("values").alias("place", "energy_kwh"))
        .filter(F.isnotnull("energy_kwh") & (F.col("near") | is_day_boundary))
        .withColumn(
            "first_ts", clock.time_bucket_start(slot, QUARTER_HOUR) + F.col("offset")
        )
        .select(*METER_KEYS, "day", "first_ts", "energy_kwh")
    )


def stuck_meter_runs(readings: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find runs of readings, 15 minutes apart, with the same non-zero energy value.

    A run has at least ``min_readings`` readings. Readings are deduplicated by meter and timestamp,
    keeping the highest id. Adjacent readings are compared within each day, and only the first and
    last rows of each run and each day are then merged across days.
    """
    if min_readings < 3:
        raise ValueError("A run needs at least three readings.")
    interval = clock.seconds_interval(QUARTER_HOUR)
    energy = F.col("energy_kwh")

    def is_same_run(adjacent: LagAccessor) -> Column:
        """Check if the adjacent row is 15 minutes away with equal energy. Null if there is no adjacent row."""
        time_diff = F.abs(F.col("first_ts") - adjacent("first_ts"))
        return F.when(
            time_diff.isNotNull(),
            (time_diff == interval) & energy.eqNullSafe(adjacent("energy_kwh")),
        )

    day_window = Window.partitionBy(*METER_KEYS, "day").orderBy("first_ts")
    run_flags = {
        "follows": is_same_run(lambda name: F.lag(name).over(day_window)),
        "is_followed": is_same_run(lambda name: F.lead(name).over(day_window)),
    }
    boundary_rows = (
        _find_stuck_candidates(readings)
        .withColumns(run_flags)
        .filter("(follows = is_followed) IS NOT TRUE")
        .withColumn("last_ts", F.col("first_ts"))
    )
    runs = merge_spans(
        boundary_rows,
        METER_KEYS,
        lambda previous: F.coalesce("follows", is_same_run(previous)),
        [F.max(energy).alias("energy_kwh")],
    )
    run_length = (
        exact.integer_divide(clock.seconds_between("first_ts", "last_ts"), QUARTER_HOUR)
        + 1
    )
    stuck_runs = runs.filter((run_length >= min_readings) & (energy != 0))
    return stuck_runs.select(
        *METER_KEYS, "first_ts", "last_ts", run_length.alias("readings"), energy
    )


def regular_series(readings: DataFrame) -> DataFrame:
    """Resample each day on which a meter reported to 96 quarter hours and forward-fill the gaps.

    ``fill_state`` is 'measured' where a reading has non-null energy (using the highest id), 'filled'
    where the meter's previous measurement is carried forward, and 'empty' before its first measurement.
    """

    def latest_energy(in_slot: Column) -> Column:
        return F.max_by(
            "energy_kwh",
            F.when(in_slot & F.isnotnull("energy_kwh"), F.col("reading_id")),
        )

    def get_block(offset: Column) -> Column:
        block = F.try_element_at("blocks", F.col("midnight") + offset)
        return F.coalesce(block, F.array_repeat(F.lit(None), SLOTS_PER_BLOCK))

    def day_slots(step: int) -> Column:
        return F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1), F.lit(step))

    day_start_slot = (F.col("first_slot") - F.col("first_slot") % SLOTS_PER_DAY).alias(
        "midnight"
    )
    preceding_days = (
        Window.partitionBy(*METER_KEYS)
        .orderBy("midnight")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_measurement = F.get("values", F.array_max("measured"))
    daily = (
        pack_quarter_hours(readings, latest_energy)
        .groupBy(*METER_KEYS, day_start_slot)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("first_slot", "values"))).alias(
                "blocks"
            )
        )
        .withColumn(
            "values", F.flatten(F.transform(day_slots(SLOTS_PER_BLOCK), get_block))
        )
        .withColumn(
            "measured",
            F.filter(day_slots(1), lambda slot: F.get("values", slot).isNotNull()),
        )
        .withColumn(
            "carried", F.last(last_measurement, ignorenulls=True).over(preceding_days)
        )
    )

    # Forward-fill each value up to the next measurement. The value carried from earlier days is slot -1.
    source_slot = F.col("from_quarter")
    end_slot = F.coalesce(F.get("measured", "next"), F.lit(SLOTS_PER_DAY))
    energy = F.coalesce(F.get("values", source_slot), "carried")
    fill_state = F.when(F.col("quarter") == source_slot, "measured").when(
        energy.isNotNull(), "filled"
    )
    return (
        daily.select(
            "*",
            F.posexplode(F.array_prepend("measured", -1)).alias("next", "from_quarter"),
        )
        .withColumn("quarter", F.explode(F.sequence(source_slot, end_slot - 1)))
        .filter("quarter >= 0")
        .select(
            *METER_KEYS,
            clock.time_bucket_start(
                F.col("midnight") + F.col("quarter"), QUARTER_HOUR
            ).alias("slot_start"),
            energy.alias("energy_kwh"),
            fill_state.otherwise("empty").alias("fill_state"),
        )
    )
