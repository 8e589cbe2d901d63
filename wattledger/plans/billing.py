"""Demand charges, bills and tariffs."""

from pyspark.sql import DataFrame, SparkSession

from wattledger import jobs
from wattledger.operators import billing, savings, tariffs, usage, weather_adjustment
from wattledger.plans import sql
from wattledger.sources.folders import create_scratch_folder
from wattledger.sources.tables import Tables


def top_peak_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive recorded peaks, to identify peak shaving opportunities."""
    tables = Tables(spark, data_dir)
    return billing.top_peak_events(tables.peaks, tables.buildings)


TOP_PEAK_EVENTS_SQL = """
SELECT (row_number() OVER (ORDER BY demand_kw DESC, peak_id))::INT AS rank, peak_id, building_id,
       building_name, peak_date, demand_kw, (15 * demand_kw)::DECIMAL(18,3) AS demand_charge_eur
FROM peak_demand JOIN buildings USING (building_id)
WHERE demand_kw IS NOT NULL
QUALIFY rank <= 10
"""


def monthly_demand_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's demand charge for each monthly peak, and its total across all months."""
    return billing.monthly_demand_charges(Tables(spark, data_dir).peaks)


MONTHLY_DEMAND_CHARGES_SQL = f"""
SELECT building_id, strftime(month_start, '%Y-%m') AS month_year,
       {sql.round2("kw")} AS monthly_peak_kw,
       {sql.round2("15 * kw")} AS monthly_demand_charge_eur,
       {sql.round2("15 * sum(kw) OVER (PARTITION BY building_id)")} AS annual_demand_charge_eur
FROM {sql.MONTHLY_PEAKS}
"""


def annual_demand_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly demand charges by building and year."""
    tables = Tables(spark, data_dir)
    return billing.annual_demand_charges(
        billing.yearly_peaks(tables.peaks), tables.buildings
    )


ANNUAL_DEMAND_CHARGES_SQL = f"""
SELECT building_id, building_name, year, months AS months_with_peaks,
       charge AS annual_demand_charge_eur
FROM {sql.YEARLY_CHARGES}
ORDER BY charge DESC, building_id, year
"""


def demand_charge_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each building's demand charges."""
    tables = Tables(spark, data_dir)
    return billing.demand_charge_yoy(
        billing.yearly_peaks(tables.peaks), tables.buildings
    )


DEMAND_CHARGE_YOY_SQL = f"""
SELECT building_id, building_name, year, charge AS annual_demand_charge_eur, previous_year,
       {sql.ratio2("100 * (charge - previous_year)", "previous_year")} AS yoy_change_percent
FROM (
    SELECT *, lag(charge) OVER (PARTITION BY building_id ORDER BY year) AS previous_year
    FROM {sql.YEARLY_CHARGES}
)
ORDER BY charge DESC, building_id, year
"""


def annual_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's annual bill from energy cost, demand charges and the fixed fee."""
    tables = Tables(spark, data_dir)
    yearly_peaks = billing.yearly_peaks(tables.peaks)
    return billing.annual_bill(
        usage.aggregate_by_year(tables.readings), yearly_peaks, tables.buildings
    )


ANNUAL_BILL_SQL = f"""
SELECT building_id, building_name, year, cost AS energy_cost_eur, charge AS demand_charge_eur,
       912.50::DECIMAL(18,2) AS fixed_fees_eur, bill AS total_annual_bill_eur
FROM {sql.YEARLY_BILLS}
ORDER BY bill DESC, building_id, year
"""


def demand_share_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand charges as a percentage of each annual bill."""
    tables = Tables(spark, data_dir)
    yearly_peaks = billing.yearly_peaks(tables.peaks)
    return billing.demand_share_annual(
        usage.aggregate_by_year(tables.readings), yearly_peaks, tables.buildings
    )


DEMAND_SHARE_ANNUAL_SQL = f"""
SELECT building_id, building_name, year, cost AS energy_cost_eur, charge AS demand_charge_eur,
       bill AS total_bill_eur, {sql.ratio2("100 * charge", "bill")} AS demand_percentage_of_bill
FROM {sql.YEARLY_BILLS}
ORDER BY demand_percentage_of_bill DESC, building_id, year
"""


def demand_share_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand charge share used for ranking, from the all-time peak and all recorded energy."""
    tables = Tables(spark, data_dir)
    totals = usage.aggregate_by_building(tables.readings)
    return billing.demand_share_all_time(totals, tables.peaks, tables.buildings)


DEMAND_SHARE_ALL_TIME_SQL = f"""
SELECT building_id, building_name, cost AS energy_cost_eur, charge AS demand_charge_eur,
       bill AS total_bill_eur, {sql.ratio2("100 * charge", "bill")} AS demand_percentage
FROM {sql.ALL_TIME_BILLS}
ORDER BY demand_percentage DESC, building_id
"""


def tariff_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly energy cost under the recorded tariffs with the flat-rate cost."""
    tables = Tables(spark, data_dir)
    return tariffs.tariff_energy_cost(tables.readings, tables.tariffs)


TARIFF_ENERGY_COST_SQL = f"""
WITH priced AS (
    SELECT r.building_id, reading_ts, energy_kwh, coalesce(
        CASE is_peak_flag WHEN true THEN peak_price_per_kwh WHEN false THEN offpeak_price_per_kwh END,
        price_per_kwh
    ) AS price
    FROM energy_readings r LEFT JOIN energy_tariffs t
        ON t.building_id = r.building_id
        AND reading_ts::DATE BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
    WHERE r.building_id IS NOT NULL AND energy_kwh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY effective_from DESC, tariff_id DESC
    ) = 1
)
SELECT building_id, date_trunc('month', reading_ts)::DATE AS month_start,
       sum(energy_kwh)::DECIMAL(18,3) AS total_kwh,
       {sql.round2("sum(energy_kwh::DECIMAL(20,3) * coalesce(price, 0.12))")} AS tariff_cost_eur,
       {sql.round2("0.12 * sum(energy_kwh)")} AS flat_cost_eur,
       count(*) - count(price) AS default_priced
FROM priced GROUP BY ALL
"""


def peak_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and metered monthly peaks to find charges worth disputing."""
    tables = Tables(spark, data_dir)
    return billing.peak_reconciliation(
        usage.aggregate_by_month(tables.readings), tables.peaks
    )


PEAK_RECONCILIATION_SQL = f"""
WITH billed AS (SELECT * FROM {sql.MONTHLY_PEAKS} WHERE kw IS NOT NULL),
metered AS (
    SELECT building_id, date_trunc('month', reading_ts)::DATE AS month_start, max(demand_kw) AS kw
    FROM energy_readings WHERE building_id IS NOT NULL AND demand_kw IS NOT NULL GROUP BY ALL
)
SELECT building_id, month_start, billed.kw AS billed_kw, metered.kw AS metered_kw,
       {sql.round2("15 * (billed.kw - metered.kw)")} AS difference_eur,
       CASE WHEN billed.kw IS NULL THEN 'readings_only'
            WHEN metered.kw IS NULL THEN 'peaks_only' ELSE 'both' END AS found_in
FROM billed FULL JOIN metered USING (building_id, month_start)
"""


def peak_shaving_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's monthly savings from capping demand at the 99th percentile."""
    return savings.peak_shaving(Tables(spark, data_dir).readings)


PEAK_SHAVING_SAVINGS_SQL = f"""
WITH monthly AS (
    SELECT building_id, date_trunc('month', reading_ts)::DATE AS month_start, demand_kw
    FROM energy_readings WHERE building_id IS NOT NULL AND demand_kw IS NOT NULL
), limits AS (
    SELECT building_id, month_start, list(demand_kw ORDER BY demand_kw) AS kw,
           1 + 0.99 * (count(*) - 1) AS place, kw[floor(place)::INT] AS low, kw[ceil(place)::INT] AS high,
           round(low + (high - low) * (place % 1), 3)::DECIMAL(10,3) AS limit_kw
    FROM monthly GROUP BY building_id, month_start
)
SELECT building_id, month_start, limit_kw, max(demand_kw) AS peak_kw,
       count(*) FILTER (demand_kw > limit_kw) AS readings_over,
       {sql.round2("0.25 * sum(greatest(demand_kw - limit_kw, 0))")} AS shifted_kwh,
       {sql.round2("15 * (max(demand_kw) - limit_kw)")} AS saving_eur
FROM monthly JOIN limits USING (building_id, month_start) GROUP BY building_id, month_start, limit_kw
"""


def peak_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each building's daily peak events from meter readings and write them as a peak table."""
    return jobs.peak_log.run(spark, data_dir, create_scratch_folder(spark, "peak-log"))


PEAK_EVENT_LOG_SQL = f"""
WITH counted AS (
    SELECT building_id, {sql.QUARTER_HOUR} AS start, energy_kwh, demand_kw FROM energy_readings
    WHERE building_id IS NOT NULL AND demand_kw IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY building_id, source, start)
), quarters AS (
    SELECT building_id, start::DATE AS peak_date, start, sum(energy_kwh) AS kwh, sum(demand_kw) AS kw
    FROM counted GROUP BY ALL
), peaks AS (
    SELECT building_id, peak_date, max(kw) AS peak, first(start ORDER BY kw DESC, start) AS reached,
           max(peak) OVER (
               PARTITION BY building_id, date_trunc('month', peak_date) ORDER BY peak_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM quarters GROUP BY building_id, peak_date HAVING peak > 0
), high AS (
    SELECT *, start - row_number() OVER (PARTITION BY building_id, peak_date ORDER BY start)
                      * INTERVAL 15 MINUTE AS stretch
    FROM quarters JOIN peaks USING (building_id, peak_date) WHERE kw >= 0.9 * peak
)
SELECT building_id, peak_date, strftime(min(start), '%H:%M:%S') AS peak_start_time,
       strftime(max(start) + INTERVAL 15 MINUTE, '%H:%M:%S') AS peak_end_time,
       sum(kwh)::DECIMAL(18,3) AS energy_kwh, peak::DECIMAL(18,3) AS demand_kw,
       {sql.round2("15 * greatest(peak - coalesce(earlier, 0), 0)")} AS cost_impact_eur
FROM high GROUP BY building_id, peak_date, peak, earlier, stretch HAVING bool_or(start = reached)
"""


def weather_adjusted_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's savings since the start of 2025, adjusted for weather and weekends."""
    tables = Tables(spark, data_dir)
    return weather_adjustment.weather_adjusted_savings(tables.readings, tables.weather)
