"""Jobs on how batteries age: one table of all that a prognosis needs, and lifetimes by charging protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.operators import ageing, analysis
from cellcycles.plans.analysis import DISCHARGE_CAPACITY_SQL, RESISTANCE_TREND_SQL, REST_PERIODS_SQL, TEMPERATURE_RISE_SQL
from cellcycles.plans.cleaning import CLEAN_NUMERIC_TEXT_SQL
from cellcycles.plans.listing import BATTERY_CYCLE_INDEX_SQL
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.store import Store
from cellcycles.sources import metadata


def ageing_table(pipe: Pipeline) -> DataFrame:
    """``battery_ageing_table`` without writing it."""
    lines = pipe.source.run_metadata()
    cycles = metadata.battery_cycle_index(pipe.profile_index, lines)
    readings = pipe.deduped_profile_rows("charge", "discharge")
    return ageing.battery_ageing(
        cycles,
        metadata.capacity_values(lines),
        analysis.delivered_charge(readings),
        analysis.rest_periods(cycles, pipe.profile_index, pipe.source.profile_samples()),
        analysis.resistance_trend(cycles),
        analysis.temperature_rise(readings),
    )


def battery_ageing_table(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Capacity, charge in and out, rest, resistance and heat per discharge run of each battery; writes Battery_ageing."""
    return (store or Store(spark)).overwrite("Battery_ageing", ageing_table(Pipeline(spark, root)))


def charge_protocol_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Median lifetime and charging time of each charging protocol, and which are the best trade-offs."""
    return ageing.protocol_lifetime(Pipeline(spark, root).source.life_cycles())


def fade_knee_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The cycle from which each cell of the cycle log fades faster, and its fade before and after."""
    return ageing.fade_knee(Pipeline(spark, root).source.life_cycles())


def ageing_factor_effects(spark: SparkSession, root: str) -> DataFrame:
    """How strongly charging time, rest and temperature shorten or lengthen cell life, one row each."""
    return ageing.factor_effects(Pipeline(spark, root).source.life_cycles())


# --- reference SQL (DuckDB, raw tables as views) ---------------------------

BATTERY_AGEING_SQL = f"""
WITH runs AS ({BATTERY_CYCLE_INDEX_SQL}),
discharged AS ({DISCHARGE_CAPACITY_SQL}),
charged AS ({DISCHARGE_CAPACITY_SQL.replace("r.type = 'discharge'", "r.type = 'charge'")}),
rest AS ({REST_PERIODS_SQL}), rct AS ({RESISTANCE_TREND_SQL}), rise AS ({TEMPERATURE_RISE_SQL}),
label AS ({CLEAN_NUMERIC_TEXT_SQL}),
d AS (
  SELECT r.*, coalesce((SELECT max(run_no) FROM runs p WHERE p.battery = r.battery AND p.run_no < r.run_no
    AND p.type = 'discharge'), 0) AS before
  FROM runs r WHERE type = 'discharge'
),
t AS (
  SELECT d.battery, d.seq, d.cycle_no, label.capacity_ah, discharged.capacity_ah AS delivered_ah,
    (SELECT -sum(c.capacity_ah) FROM runs p JOIN charged c ON c.Idx = p.Idx
      WHERE p.battery = d.battery AND p.type = 'charge' AND p.run_no BETWEEN d.before AND d.run_no) AS charged_ah,
    rest.rest_s,
    (SELECT arg_max(rct.rct_ohm, p.run_no) FROM runs p JOIN rct ON rct.seq = p.seq
      WHERE p.battery = d.battery AND p.run_no < d.run_no AND rct.rct_ohm IS NOT NULL) AS rct_ohm,
    rise.peak_temp
  FROM d LEFT JOIN label ON label.seq = d.seq LEFT JOIN discharged ON discharged.Idx = d.Idx
  LEFT JOIN rest ON rest.next_seq = d.seq LEFT JOIN rise ON rise.Idx = d.Idx
)
SELECT *, CASE WHEN charged_ah > 0 THEN delivered_ah / charged_ah END AS efficiency FROM t"""

CELL_LIVES_CTE = r"""
counted AS (SELECT DISTINCT * FROM life_cycles WHERE isfinite(discharge_ah)),
lives AS (
  SELECT cell_id, min(cycle_no) FILTER (WHERE discharge_ah <= 1.4) AS eol_cycle,
    coalesce(min(cycle_no) FILTER (WHERE discharge_ah <= 1.4), max(cycle_no)) AS observed_to,
    min(nullif(upper(regexp_replace(protocol, '\s', '', 'g')), '')) AS protocol
  FROM counted GROUP BY cell_id
)"""

CHARGE_PROTOCOL_LIFETIME_SQL = "WITH " + CELL_LIVES_CTE + r""",
risk AS (
  SELECT protocol, eol_cycle AS t, count(*) AS ended,
    (SELECT count(*) FROM lives o WHERE o.protocol = l.protocol AND o.observed_to >= l.eol_cycle) AS alive
  FROM lives l WHERE eol_cycle IS NOT NULL GROUP BY protocol, eol_cycle
),
survival AS (
  SELECT protocol, t, (SELECT product(1 - ended / alive) FROM risk e WHERE e.protocol = r.protocol AND e.t <= r.t) AS s FROM risk r
),
p AS (
  SELECT protocol, count(*) AS cells, count(eol_cycle) AS ended,
    (SELECT min(t) FROM survival s WHERE s.protocol = l.protocol AND s.s <= 0.5 + 1e-9) AS median_life,
    (SELECT avg(charge_min) FROM counted c JOIN lives o USING (cell_id) WHERE o.protocol = l.protocol AND isfinite(charge_min))
      AS charge_min
  FROM lives l WHERE protocol IS NOT NULL GROUP BY protocol
)
SELECT *, CASE WHEN median_life IS NOT NULL AND charge_min IS NOT NULL THEN NOT EXISTS (
    SELECT 1 FROM p o WHERE o.median_life >= p.median_life AND o.charge_min <= p.charge_min
      AND (o.median_life > p.median_life OR o.charge_min < p.charge_min)) END AS best
FROM p"""


FADE_KNEE_CYCLE_SQL = r"""
WITH k AS (SELECT DISTINCT * FROM life_cycles WHERE isfinite(discharge_ah)),
cells AS (SELECT cell_id, count(DISTINCT cycle_no) AS cycles FROM k GROUP BY cell_id),
side AS (
  SELECT c.cell_id, c.cycle_no AS knee, k.cycle_no > c.cycle_no AS after, count(DISTINCT k.cycle_no) AS n,
    regr_slope(k.discharge_ah, k.cycle_no) AS slope,
    regr_syy(k.discharge_ah, k.cycle_no) - regr_sxy(k.discharge_ah, k.cycle_no) ** 2 / regr_sxx(k.discharge_ah, k.cycle_no) AS rest
  FROM (SELECT DISTINCT cell_id, cycle_no FROM k) c JOIN k USING (cell_id) GROUP BY ALL HAVING n >= 10
),
tried AS (
  SELECT b.cell_id, b.knee, b.slope AS slope_before, a.slope AS slope_after, b.rest + a.rest AS rest,
    min(b.rest + a.rest) OVER (PARTITION BY b.cell_id) AS least
  FROM side b JOIN side a ON a.cell_id = b.cell_id AND a.knee = b.knee AND a.after AND NOT b.after
),
best AS (
  SELECT * FROM tried WHERE rest <= least * (1 + 1e-9) QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY knee) = 1
)
SELECT cell_id, cycles, knee AS knee_cycle, slope_before, slope_after
FROM cells LEFT JOIN (SELECT * FROM best WHERE slope_after < slope_before) USING (cell_id)"""
