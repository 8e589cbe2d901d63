"""Shared SQL expression builders and subqueries."""


def round2(expr: str) -> str:
    """Build SQL that rounds a decimal to two places, half away from zero."""
    return f"round({expr}, 2)::DECIMAL(18,2)"


def ratio2(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded to two places, using integer arithmetic because DuckDB divides in doubles."""
    scaled_num, scaled_den = (
        f"(({operand})::DECIMAL(30,6) * 1000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    hundredths = f"(200 * abs({scaled_num}) + abs({scaled_den})) // nullif(2 * abs({scaled_den}), 0)"
    return f"((sign({scaled_num}) * sign({scaled_den}) * ({hundredths}))::DECIMAL(20,0) * 0.01)::DECIMAL(18,2)"


def load_factor(total_kwh: str, peak_kw: str, reading_count: str) -> str:
    """Build SQL for the load factor as a percentage, rounded to two places."""
    return ratio2(f"100 * {total_kwh}", f"{peak_kw} * {reading_count} * 0.25")


def efficiency_rating(total_kwh: str, peak_kw: str, reading_count: str) -> str:
    """Build SQL for the efficiency rating, based on the unrounded load factor."""
    actual_kwh = f"sign({peak_kw}) * {total_kwh}"
    kwh_at_peak = f"abs({peak_kw}) * {reading_count} * 0.25"
    return f"""CASE WHEN {actual_kwh} > 0.6 * {kwh_at_peak} THEN 'Efficient'
        WHEN {actual_kwh} > 0.4 * {kwh_at_peak} THEN 'Average' ELSE 'Inefficient' END"""


def mean(expr: str) -> str:
    """Build SQL for the mean of values with three decimal places, as one division of scaled integers."""
    return f"((1000 * sum({expr}))::DOUBLE / nullif(1000 * count({expr}), 0))"


def at_least_zero(expr: str) -> str:
    """Build SQL that clips negative values to zero and preserves nulls."""
    return f"CASE WHEN {expr} < 0 THEN 0 ELSE {expr} END"


def union(queries) -> str:
    """Combine ``queries`` with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


QUARTER_HOUR = "time_bucket(INTERVAL 15 MINUTE, reading_ts)"

# Registered buildings that have readings, with their totals.
METERED_BUILDINGS = """(
    SELECT * FROM buildings JOIN (
        SELECT building_id, sum(energy_kwh) AS kwh, max(demand_kw) AS kw, count(*) AS n,
               sum(demand_kw) AS kw_sum, count(demand_kw) AS kw_count
        FROM energy_readings GROUP BY building_id
    ) USING (building_id)
)"""

MONTHLY_PEAKS = """(
    SELECT building_id, date_trunc('month', peak_date)::DATE AS month_start, max(demand_kw) AS kw
    FROM peak_demand WHERE building_id IS NOT NULL AND peak_date IS NOT NULL GROUP BY ALL
)"""

YEARLY_CHARGES = f"""(
    SELECT building_id, building_name, year(month_start)::INT AS year, count(*)::INT AS months,
           {round2("15 * sum(kw)")} AS charge
    FROM {MONTHLY_PEAKS} JOIN buildings USING (building_id) GROUP BY ALL
)"""

YEARLY_BILLS = f"""(
    SELECT *, {round2("cost + charge + 912.50")} AS bill
    FROM {YEARLY_CHARGES} JOIN (
        SELECT building_id, year(reading_ts)::INT AS year, {round2("0.12 * sum(energy_kwh)")} AS cost
        FROM energy_readings GROUP BY ALL
    ) USING (building_id, year)
)"""

ALL_TIME_BILLS = f"""(
    SELECT building_id, building_name, {round2("0.12 * kwh")} AS cost, charge,
           {round2("cost + charge + 912.50")} AS bill
    FROM {METERED_BUILDINGS} JOIN (
        SELECT building_id, {round2("15 * max(demand_kw)")} AS charge FROM peak_demand GROUP BY ALL
    ) USING (building_id)
)"""

LATEST_TEMPERATURES = """(
    SELECT building_id, weather_date, arg_max(temperature_avg, weather_id)::DOUBLE AS degrees
    FROM weather_data WHERE temperature_avg IS NOT NULL GROUP BY ALL
)"""
