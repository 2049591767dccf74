"""Reference SQL (DuckDB dialect) stating what several jobs return.

The tables are registered as views under their names (aq_day_records, station_catalogue,
city_temperatures, ...).  Tests run these statements next to the Spark jobs and compare
the results; they are an independent statement of the rules, not a second engine.
Timestamps come out as naive UTC values.
"""

from __future__ import annotations

from panelcast.operators.readings import DEFAULT_INGESTED_AT
from panelcast.sources.tables import DAY_RECORD_COLUMNS

_INGESTED = DEFAULT_INGESTED_AT.strftime("%Y-%m-%d %H:%M:%S")
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _dec(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{_DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _int(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{_INTEGER}') THEN TRY_CAST({s} AS INTEGER) END)"


_HOURS = ", ".join(f"h{i:02d}" for i in range(1, 25))
_FLAGS = ", ".join(f"v{i:02d}" for i in range(1, 25))

# NO2 cells of the day records: one row per line and hour slot, with the local date,
# the naive local time and the UTC instant under the DST policy (standard time for a
# repeated hour, NULL for a spring-gap hour).
def _cells_cte(codes: str = "8") -> str:
    return f"""
lines AS (
  SELECT source_file, line_number, split_part(punto_muestreo, '_', 1) AS station_id,
         {_int('ano')} AS y, {_int('mes')} AS m, {_int('dia')} AS d,
         [{_HOURS}] AS hv, [{_FLAGS}] AS fv
  FROM aq_day_records
  WHERE {_dec('magnitud')} IN ({codes})
),
cells0 AS (
  SELECT source_file, line_number, station_id, y, r.range::INTEGER AS hour,
         {_dec('hv[r.range + 1]')} AS value,
         upper({_strip('fv[r.range + 1]')}) AS flag,
         TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) AS obs_date
  FROM lines CROSS JOIN range(24) r
),
cells AS (
  SELECT *, obs_date + to_hours(hour) AS local_time,
         CASE WHEN timezone('Europe/Madrid', timezone('Europe/Madrid', obs_date + to_hours(hour)))
                   = obs_date + to_hours(hour)
              THEN timezone('UTC', timezone('Europe/Madrid', obs_date + to_hours(hour))) END
           AS observed_at
  FROM cells0
)"""


CELLS_CTE = _cells_cte()
READINGS_CTE = CELLS_CTE + f""",
readings AS (
  SELECT station_id, observed_at, value AS no2_ug_m3, 'V' AS validity, source_file,
         y AS source_year, TIMESTAMP '{_INGESTED}' AS ingested_at
  FROM cells
  WHERE flag = 'V' AND value >= 0 AND observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, observed_at
                             ORDER BY source_file DESC, line_number DESC) = 1
),
local_readings AS (
  SELECT *, timezone('Europe/Madrid', timezone('UTC', observed_at)) AS local_time
  FROM readings
)"""

_FECHA = _strip("fecha_alta")
STATIONS_CTE = rf"""
stations AS (
  SELECT {_strip('codigo')} AS station_id, {_int('codigo_corto')} AS station_code,
         {_strip('estacion')} AS station_name, {_strip('direccion')} AS address,
         {_strip('cod_tipo')} AS station_type_code, {_strip('nom_tipo')} AS station_type,
         {_dec('altitud')} AS altitude_m,
         {_dec("replace(" + _strip('longitud') + ", ',', '.')")} AS longitude,
         {_dec("replace(" + _strip('latitud') + ", ',', '.')")} AS latitude,
         CASE WHEN regexp_matches({_FECHA}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$')
              THEN TRY_CAST(split_part({_FECHA}, '/', 3) || '-' || lpad(split_part({_FECHA}, '/', 2), 2, '0')
                            || '-' || lpad(split_part({_FECHA}, '/', 1), 2, '0') AS DATE) END AS opened_on,
         coalesce(upper({_strip('no2')}) = 'X', false) AS measures_no2,
         TIMESTAMP '{_INGESTED}' AS ingested_at
  FROM station_catalogue
  WHERE {_strip('codigo')} IS NOT NULL AND {_strip('estacion')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_strip('codigo')}
                             ORDER BY source_file DESC, line_number DESC) = 1
)"""

BOTH_CTE = READINGS_CTE + "," + STATIONS_CTE


def _ratio_half_even(num: str, den: str) -> str:
    """Exact integer num / den with ties to even (non-negative num, positive den)."""
    return (f"(CASE WHEN ({den}) > 0 THEN ({num}) // ({den}) + CASE "
            f"WHEN 2 * (({num}) % ({den})) > ({den}) THEN 1 "
            f"WHEN 2 * (({num}) % ({den})) = ({den}) THEN (({num}) // ({den})) % 2 "
            f"ELSE 0 END END)")


def _percent(part: str, whole: str) -> str:
    return f"({_ratio_half_even(f'CAST({part} AS BIGINT) * 10000', f'CAST({whole} AS BIGINT)')} / 100.0)"


def _mean2(col: str) -> str:
    total = f"sum(CAST(round({col} * 10000) AS BIGINT))"
    return f"({_ratio_half_even(total, f'count({col}) * 100')} / 100.0)"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


NORMALIZE_READINGS_SQL = _with(READINGS_CTE, "SELECT * EXCLUDE (local_time) FROM local_readings")
UNPIVOT_HOURS_SQL = _with(CELLS_CTE, """
SELECT source_file, line_number, hour, station_id, obs_date, value, flag FROM cells""")
NORMALIZE_STATIONS_SQL = _with(STATIONS_CTE, "SELECT * FROM stations")
STAGE_READINGS_SQL = _with(READINGS_CTE, """
SELECT station_id, observed_at, no2_ug_m3, source_file, source_year, ingested_at
FROM readings WHERE validity = 'V'""")
STAGE_STATIONS_SQL = _with(STATIONS_CTE, "SELECT * FROM stations WHERE measures_no2")

FACT_OBSERVATIONS_SQL = _with(BOTH_CTE, """
SELECT r.station_id, r.observed_at, r.no2_ug_m3, s.station_name, s.station_type, s.altitude_m,
       s.longitude AS station_longitude, s.latitude AS station_latitude, r.source_year
FROM readings r JOIN stations s ON r.station_id = s.station_id AND s.measures_no2""")

STATION_DAILY_MART_SQL = _with(BOTH_CTE, """
SELECT r.station_id, s.station_name, date_trunc('day', r.observed_at) AS observed_date,
       count(*) AS observed_hours, avg(r.no2_ug_m3) AS avg_no2_ug_m3,
       min(r.no2_ug_m3) AS min_no2_ug_m3, max(r.no2_ug_m3) AS max_no2_ug_m3
FROM readings r JOIN stations s ON r.station_id = s.station_id AND s.measures_no2
GROUP BY ALL""")

STATION_HOURLY_ROLLUP_SQL = _with(BOTH_CTE, """
, no2 AS (SELECT * FROM stations WHERE measures_no2),
totals AS (SELECT station_type, count(*) AS n FROM no2 GROUP BY station_type),
agg AS (
  SELECT r.observed_at, s.station_type, count(*) AS stations_reporting,
         avg(r.no2_ug_m3) AS mean_no2_ug_m3, stddev_samp(r.no2_ug_m3) AS std_no2_ug_m3,
         min(r.no2_ug_m3) AS min_no2_ug_m3, max(r.no2_ug_m3) AS max_no2_ug_m3
  FROM readings r JOIN no2 s ON r.station_id = s.station_id
  GROUP BY r.observed_at, s.station_type)
SELECT a.*, 100.0 * a.stations_reporting / t.n AS coverage_pct
FROM agg a LEFT JOIN totals t ON a.station_type IS NOT DISTINCT FROM t.station_type""")

CHECK_STATION_RELATIONSHIP_SQL = _with(BOTH_CTE, """
SELECT station_id, count(*) AS readings, min(observed_at) AS first_observed_at,
       max(observed_at) AS last_observed_at
FROM readings
WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM stations WHERE measures_no2)
GROUP BY station_id""")

_REQUIRED = ["station_id", "station_code", "station_name", "station_type", "altitude_m",
             "longitude", "latitude", "opened_on", "measures_no2"]
CHECK_NOT_NULL_SQL = _with(STATIONS_CTE, "\nUNION ALL\n".join(
    f"SELECT station_id, '{c}' AS column_name FROM stations WHERE {c} IS NULL" for c in _REQUIRED))

HOUR_PROFILE_SQL = _with(READINGS_CTE, """
SELECT hour(local_time) AS hour, avg(no2_ug_m3) AS mean_no2, count(*) AS rows
FROM local_readings GROUP BY 1""")
DAILY_PROFILE_SQL = _with(READINGS_CTE, """
SELECT CAST(local_time AS DATE) AS obs_date, avg(no2_ug_m3) AS mean_no2, count(*) AS rows
FROM local_readings GROUP BY 1""")
MONTH_PROFILE_SQL = _with(READINGS_CTE, """
SELECT month(local_time) AS month, avg(no2_ug_m3) AS mean_no2, count(*) AS rows
FROM local_readings GROUP BY 1""")
WEEKDAY_PROFILE_SQL = _with(READINGS_CTE, """
SELECT day_name, mean_no2, CAST(rank() OVER (ORDER BY mean_no2 DESC) AS INTEGER) AS rank
FROM (SELECT dayname(local_time) AS day_name, avg(no2_ug_m3) AS mean_no2
      FROM local_readings GROUP BY 1)""")
PEAK_WEEKEND_PROFILE_SQL = _with(READINGS_CTE, """
SELECT (hour(local_time) BETWEEN 7 AND 9 OR hour(local_time) BETWEEN 17 AND 19) AS is_peak,
       isodow(local_time) >= 6 AS is_weekend, avg(no2_ug_m3) AS mean_no2, count(*) AS rows
FROM local_readings GROUP BY 1, 2""")
STATION_GEO_MEANS_SQL = _with(BOTH_CTE, """
SELECT m.station_id, m.mean_no2, m.rows, s.station_name, s.latitude, s.longitude, s.altitude_m
FROM (SELECT station_id, avg(no2_ug_m3) AS mean_no2, count(*) AS rows
      FROM readings GROUP BY station_id) m
LEFT JOIN stations s ON m.station_id = s.station_id""")
EXTREME_STATIONS_SQL = _with(READINGS_CTE, """
, means AS (SELECT station_id, avg(no2_ug_m3) AS mean_no2 FROM readings
            WHERE station_id IS NOT NULL GROUP BY station_id)
SELECT 'lowest' AS side, CAST(row_number() OVER (ORDER BY mean_no2, station_id) AS INTEGER) AS rank,
       station_id, mean_no2 FROM means QUALIFY row_number() OVER (ORDER BY mean_no2, station_id) <= 2
UNION ALL
SELECT 'highest', CAST(row_number() OVER (ORDER BY mean_no2 DESC, station_id) AS INTEGER),
       station_id, mean_no2 FROM means QUALIFY row_number() OVER (ORDER BY mean_no2 DESC, station_id) <= 2
""")
STATION_MONTH_PROFILE_SQL = _with(BOTH_CTE, """
SELECT month(r.local_time) AS month, s.station_name, avg(r.no2_ug_m3) AS mean_no2, count(*) AS rows
FROM local_readings r JOIN stations s ON r.station_id = s.station_id
GROUP BY 1, 2""")

INVALID_BY_HOUR_SQL = _with(CELLS_CTE, """
SELECT r.range::INTEGER AS hour, coalesce(c.invalid, 0) AS invalid
FROM range(24) r LEFT JOIN (SELECT hour, count_if(flag = 'N') AS invalid FROM cells GROUP BY hour) c
  ON c.hour = r.range""")
INVALID_RATE_SQL = _with(CELLS_CTE, """
SELECT station_id, hour, n_invalid, n_valid,
       {pct} AS percent
FROM (SELECT station_id, hour, count_if(flag = 'N') AS n_invalid, count_if(flag = 'V') AS n_valid
      FROM cells GROUP BY station_id, hour)""".replace("{pct}", _percent("n_invalid", "n_invalid + n_valid")))
FILTER_RETENTION_SQL = _with(CELLS_CTE, """
SELECT count(*) AS cells, count_if(flag = 'V' AND value >= 0) AS kept,
       {pct} AS percent
FROM cells""".replace("{pct}", _percent("count_if(flag = 'V' AND value >= 0)", "count(*)")))
DISTINCT_VALUES_SQL = _with(CELLS_CTE, "SELECT flag, count(*) AS cells FROM cells GROUP BY flag")
BAD_STATION_DAYS_SQL = _with(CELLS_CTE, """
SELECT source_file, line_number, any_value(station_id) AS station_id, any_value(obs_date) AS obs_date,
       CAST(count_if(flag = 'N') AS INTEGER) AS invalid_hours
FROM cells GROUP BY source_file, line_number HAVING count_if(flag = 'N') > 3""")
CHECK_NON_NEGATIVE_SQL = _with(CELLS_CTE, """
SELECT source_file, line_number, hour, station_id, value FROM cells WHERE value < 0""")
LEGACY_CTE = CELLS_CTE + """,
legacy AS (
  SELECT source_file, line_number, station_id, local_time + INTERVAL 30 MINUTE AS time,
         CASE WHEN value <> 0 THEN value END AS value
  FROM cells WHERE obs_date IS NOT NULL
)"""
LEGACY_LONG_READINGS_SQL = _with(LEGACY_CTE, "SELECT * FROM legacy")
WORST_MISSING_DAY_SQL = _with(LEGACY_CTE, """
SELECT CAST(time AS DATE) AS obs_date, count_if(value IS NULL) AS missing
FROM legacy GROUP BY 1 ORDER BY missing DESC, obs_date LIMIT 1""")
IMPUTE_DAILY_MEAN_SQL = _with(LEGACY_CTE, """
SELECT source_file, line_number, station_id, time,
       coalesce(value, avg(value) OVER (PARTITION BY CAST(time AS DATE))) AS value,
       value IS NULL AND avg(value) OVER (PARTITION BY CAST(time AS DATE)) IS NOT NULL AS imputed
FROM legacy""")
NETWORK_DAILY_HEALTH_SQL = _with(READINGS_CTE, """
, r AS (SELECT CAST(local_time AS DATE) AS obs_date, count(DISTINCT station_id) AS stations,
               count(*) AS readings, avg(no2_ug_m3) AS mean_no2 FROM local_readings GROUP BY 1),
c AS (SELECT obs_date, count_if(flag = 'V') AS valid_cells, count_if(flag = 'N') AS invalid_cells
      FROM cells WHERE obs_date IS NOT NULL GROUP BY 1)
SELECT coalesce(r.obs_date, c.obs_date) AS obs_date, coalesce(r.stations, 0) AS stations,
       coalesce(r.readings, 0) AS readings, r.mean_no2,
       coalesce(c.valid_cells, 0) AS valid_cells, coalesce(c.invalid_cells, 0) AS invalid_cells
FROM r FULL OUTER JOIN c ON r.obs_date = c.obs_date""")
CITY_HOURLY_MEAN_SQL = _with(READINGS_CTE, """
, t AS (SELECT CAST(date AS DATE) + to_hours(hour - 1) AS local_hour, min(temp) AS temp
        FROM city_temperatures WHERE TRY_CAST(date AS DATE) IS NOT NULL
          AND hour BETWEEN 1 AND 24 GROUP BY 1)
SELECT m.local_hour, m.no2_mean, t.temp
FROM (SELECT local_time AS local_hour, {mean} AS no2_mean
      FROM local_readings GROUP BY 1) m
LEFT JOIN t ON m.local_hour = t.local_hour""".replace("{mean}", _mean2("no2_ug_m3")))
QUARANTINE_REJECTED_CELLS_SQL = _with(CELLS_CTE, """
, tagged AS (
  SELECT *, CASE WHEN flag IS NULL OR flag <> 'V' THEN 'flag'
                 WHEN value IS NULL THEN 'value'
                 WHEN value < 0 THEN 'negative'
                 WHEN obs_date IS NULL THEN 'date'
                 WHEN observed_at IS NULL THEN 'dst_gap' END AS reason
  FROM cells)
SELECT source_file, line_number, hour, station_id, observed_at, reason FROM tagged
WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, line_number, hour, station_id, observed_at, 'superseded' FROM tagged
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at
                           ORDER BY source_file DESC, line_number DESC) > 1""")

NULL_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count(*) AS rows FROM aq_day_records"
    for c in DAY_RECORD_COLUMNS) + ")"
DISTINCT_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM aq_day_records"
    for c in DAY_RECORD_COLUMNS) + ")"
CHECK_UNIQUE_GRAIN_SQL = f"""
SELECT punto_muestreo, magnitud, year, month, day, count(*) AS row_count,
       count(DISTINCT source_file) AS files
FROM (SELECT {_strip('punto_muestreo')} AS punto_muestreo,
             CASE WHEN {_dec('magnitud')} = floor({_dec('magnitud')})
                  THEN CAST({_dec('magnitud')} AS INTEGER) END AS magnitud,
             {_int('ano')} AS year, {_int('mes')} AS month, {_int('dia')} AS day, source_file
      FROM aq_day_records)
WHERE magnitud IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""
FUNCTIONAL_DEPENDENCY_SQL = f"""
SELECT station_id, count(*) AS lines, count(DISTINCT name) AS names,
       count(DISTINCT address) AS addresses,
       count(DISTINCT name) <= 1 AND count(DISTINCT address) <= 1 AS holds
FROM (SELECT {_strip('codigo')} AS station_id, {_strip('estacion')} AS name,
             {_strip('direccion')} AS address FROM station_catalogue)
WHERE station_id IS NOT NULL GROUP BY station_id"""


REFERENCE_SQL = {
    "stage_readings": STAGE_READINGS_SQL,
    "stage_stations": STAGE_STATIONS_SQL,
    "fact_observations": FACT_OBSERVATIONS_SQL,
    "station_daily_mart": STATION_DAILY_MART_SQL,
    "station_hourly_rollup": STATION_HOURLY_ROLLUP_SQL,
    "check_station_relationship": CHECK_STATION_RELATIONSHIP_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "hour_profile": HOUR_PROFILE_SQL,
    "daily_profile": DAILY_PROFILE_SQL,
    "month_profile": MONTH_PROFILE_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "peak_weekend_profile": PEAK_WEEKEND_PROFILE_SQL,
    "station_geo_means": STATION_GEO_MEANS_SQL,
    "extreme_stations": EXTREME_STATIONS_SQL,
    "station_month_profile": STATION_MONTH_PROFILE_SQL,
    "invalid_by_hour": INVALID_BY_HOUR_SQL,
    "invalid_rate": INVALID_RATE_SQL,
    "filter_retention": FILTER_RETENTION_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "bad_station_days": BAD_STATION_DAYS_SQL,
    "check_non_negative": CHECK_NON_NEGATIVE_SQL,
    "legacy_long_readings": LEGACY_LONG_READINGS_SQL,
    "worst_missing_day": WORST_MISSING_DAY_SQL,
    "impute_daily_mean": IMPUTE_DAILY_MEAN_SQL,
    "network_daily_health": NETWORK_DAILY_HEALTH_SQL,
    "city_hourly_mean": CITY_HOURLY_MEAN_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "distinct_profile": DISTINCT_PROFILE_SQL,
    "check_unique_grain": CHECK_UNIQUE_GRAIN_SQL,
    "functional_dependency": FUNCTIONAL_DEPENDENCY_SQL,
}


# Panel and features ------------------------------------------------------------------

PANEL_CTE = BOTH_CTE + """,
collapsed AS (
  SELECT station_id, observed_at AS t, avg(no2_ug_m3) AS v FROM readings
  WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND no2_ug_m3 IS NOT NULL
  GROUP BY 1, 2
),
spans AS (SELECT station_id, min(t) AS lo, max(t) AS hi FROM collapsed GROUP BY 1),
grid AS (
  SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS prediction_created_at
  FROM spans
),
panel AS (
  SELECT g.station_id, g.prediction_created_at, c.v AS no2_ug_m3,
         coalesce(s.station_type, 'unknown') AS station_type, s.altitude_m,
         s.longitude AS station_longitude, s.latitude AS station_latitude
  FROM grid g
  LEFT JOIN collapsed c ON c.station_id = g.station_id AND c.t = g.prediction_created_at
  LEFT JOIN stations s ON s.station_id = g.station_id
)"""

_W = "PARTITION BY station_id ORDER BY prediction_created_at"


def _frame(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


def _features_cte(horizons=(1, 24, 72), include_target: bool = True) -> str:
    lags = ",\n         ".join(f"lag(no2_ug_m3, {k}) OVER ({_W}) AS no2_lag_{k}h"
                                for k in (1, 2, 3, 24, 48, 72, 168))
    rolls = []
    for n in (3, 24, 168):
        ok = f"count(no2_ug_m3) OVER {_frame(n)} = {n}"
        rolls.append(f"CASE WHEN {ok} THEN avg(no2_ug_m3) OVER {_frame(n)} END AS no2_roll_mean_{n}h")
        rolls.append(f"CASE WHEN {ok} THEN stddev_samp(no2_ug_m3) OVER {_frame(n)} END "
                     f"AS no2_roll_std_{n}h")
    shifts = sorted({o for h in horizons for o in
                     ((-(-h // 24)) * 24 - h, (-(-h // 168)) * 168 - h) if o > 0})
    extra = [f"lead(no2_ug_m3, {h}) OVER ({_W}) AS lead_{h}" for h in horizons]
    extra += [f"lag(no2_ug_m3, {o}) OVER ({_W}) AS back_{o}" for o in shifts]
    local = "timezone('Europe/Madrid', timezone('UTC', prediction_created_at))"
    cal = (f"sin(2 * pi() * hour({local}) / 24) AS hour_sin, cos(2 * pi() * hour({local}) / 24) AS hour_cos, "
           f"sin(2 * pi() * (isodow({local}) - 1) / 7) AS day_of_week_sin, "
           f"cos(2 * pi() * (isodow({local}) - 1) / 7) AS day_of_week_cos, "
           f"sin(2 * pi() * dayofyear({local}) / 365.25) AS day_of_year_sin, "
           f"cos(2 * pi() * dayofyear({local}) / 365.25) AS day_of_year_cos, "
           f"CAST(CASE WHEN isodow({local}) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend")
    base = (f"""base AS (
  SELECT *, {cal},
         {lags},
         {', '.join(rolls)},
         {', '.join(extra)}
  FROM panel
  WHERE altitude_m IS NOT NULL AND station_longitude IS NOT NULL AND station_latitude IS NOT NULL
)""")
    feature_cols = ("station_id, prediction_created_at, no2_ug_m3, station_type, altitude_m, "
                    "station_longitude, station_latitude")
    numeric = ("hour_sin, hour_cos, day_of_week_sin, day_of_week_cos, day_of_year_sin, "
               "day_of_year_cos, no2_lag_1h, no2_lag_2h, no2_lag_3h, no2_lag_24h, no2_lag_48h, "
               "no2_lag_72h, no2_lag_168h, no2_roll_mean_3h, no2_roll_mean_24h, no2_roll_mean_168h, "
               "no2_roll_std_3h, no2_roll_std_24h, no2_roll_std_168h, is_weekend")
    parts = []
    for h in horizons:
        o24 = (-(-h // 24)) * 24 - h
        o168 = (-(-h // 168)) * 168 - h
        b24 = "no2_ug_m3" if o24 == 0 else f"back_{o24}"
        b168 = "no2_ug_m3" if o168 == 0 else f"back_{o168}"
        target = f", lead_{h} AS target_no2_ug_m3" if include_target else ""
        parts.append(f"SELECT {feature_cols}, CAST({h} AS INTEGER) AS horizon_hours, {numeric}, "
                     f"prediction_created_at + to_hours({h}) AS target_at{target}, "
                     f"{b24} AS baseline_24h, {b168} AS baseline_168h FROM base")
    required = [c.strip() for c in numeric.split(",")] + [
        "altitude_m", "station_longitude", "station_latitude", "baseline_24h", "baseline_168h"]
    if include_target:
        required.append("target_no2_ug_m3")
    where = " AND ".join(f"{c} IS NOT NULL" for c in required)
    return (PANEL_CTE + ",\n" + base + ",\nfeatures AS (SELECT * FROM ("
            + "\nUNION ALL\n".join(parts) + f") WHERE {where})")


HOURLY_PANEL_SQL = _with(PANEL_CTE, "SELECT * FROM panel")
FEATURE_FRAME_SQL = _with(_features_cte(), "SELECT * FROM features")
STATION_NAIVE_ERROR_SQL = _with(_features_cte((24,)), """
SELECT station_id, count(*) AS rows,
       avg(abs(target_no2_ug_m3 - baseline_24h)) AS mae,
       sqrt(avg((target_no2_ug_m3 - baseline_24h) ^ 2)) AS rmse,
       CASE WHEN avg(abs(target_no2_ug_m3 - baseline_168h)) <> 0
            THEN avg(abs(target_no2_ug_m3 - baseline_24h)) / avg(abs(target_no2_ug_m3 - baseline_168h))
       END AS mase,
       100 * avg(CASE WHEN abs(target_no2_ug_m3) + abs(baseline_24h) = 0 THEN 0
                      ELSE 2 * abs(target_no2_ug_m3 - baseline_24h)
                           / (abs(target_no2_ug_m3) + abs(baseline_24h)) END) AS smape
FROM features GROUP BY station_id""")
LATEST_FRESH_ORIGINS_SQL = _with(_features_cte(include_target=False), """
, latest AS (SELECT horizon_hours, station_id, max(prediction_created_at) AS prediction_created_at
             FROM features GROUP BY 1, 2),
newest AS (SELECT horizon_hours, max(prediction_created_at) AS newest FROM features GROUP BY 1)
SELECT l.horizon_hours, l.station_id, l.prediction_created_at,
       l.prediction_created_at + to_hours(l.horizon_hours) AS target_at
FROM latest l JOIN newest n USING (horizon_hours)
WHERE l.prediction_created_at >= n.newest - INTERVAL 336 HOUR""")

REFERENCE_SQL.update({
    "hourly_panel": HOURLY_PANEL_SQL,
    "feature_frame": FEATURE_FRAME_SQL,
    "station_naive_error": STATION_NAIVE_ERROR_SQL,
    "latest_fresh_origins": LATEST_FRESH_ORIGINS_SQL,
})


# Folds, baselines and report tables -----------------------------------------------

FOLDS_CTE = _features_cte() + """,
times AS (SELECT DISTINCT horizon_hours, prediction_created_at FROM features),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY horizon_hours ORDER BY prediction_created_at DESC) AS r
  FROM times
),
folds AS (
  SELECT s.horizon_hours, f.fold, s.prediction_created_at AS validation_start,
         e.prediction_created_at + INTERVAL 1 HOUR AS validation_end
  FROM (SELECT unnest([1, 2, 3]) AS fold) f
  JOIN ranked s ON s.r = 1008 - (f.fold - 1) * 336
  JOIN ranked e ON e.horizon_hours = s.horizon_hours AND e.r = 1008 - f.fold * 336 + 1
),
assigned AS (
  SELECT x.*, f.fold, f.validation_start, f.validation_end,
         CASE WHEN x.prediction_created_at >= f.validation_start
                   AND x.prediction_created_at < f.validation_end
              THEN 'validation' ELSE 'train' END AS role
  FROM features x JOIN folds f ON x.horizon_hours = f.horizon_hours
  WHERE (x.target_at < f.validation_start
         AND x.prediction_created_at >= f.validation_start - INTERVAL 17520 HOUR)
     OR (x.prediction_created_at >= f.validation_start AND x.prediction_created_at < f.validation_end)
),
scales AS (
  SELECT horizon_hours, fold, station_id, count(*) AS rows,
         avg(abs(target_no2_ug_m3 - baseline_168h)) AS scale
  FROM assigned WHERE role = 'train' GROUP BY 1, 2, 3
),
preds AS (
  SELECT station_id, prediction_created_at, horizon_hours, fold, 'seasonal_naive_24h' AS model,
         target_no2_ug_m3 AS a, baseline_24h AS p FROM assigned WHERE role = 'validation'
  UNION ALL
  SELECT station_id, prediction_created_at, horizon_hours, fold, 'seasonal_naive_168h',
         target_no2_ug_m3, baseline_168h FROM assigned WHERE role = 'validation'
),
grouped AS (
  SELECT model, horizon_hours, fold, station_id, grouping(station_id) AS overall,
         count(*) AS rows, avg(abs(a - p)) AS mae, sqrt(avg((a - p) ^ 2)) AS rmse,
         100 * avg(CASE WHEN abs(a) + abs(p) = 0 THEN 0 ELSE 2 * abs(a - p) / (abs(a) + abs(p)) END)
           AS smape,
         min(prediction_created_at) AS lo, max(prediction_created_at) AS hi
  FROM preds
  GROUP BY GROUPING SETS ((model, horizon_hours, fold), (model, horizon_hours, fold, station_id))
),
fold_mean AS (SELECT horizon_hours, fold, avg(scale) AS mean_scale FROM scales GROUP BY 1, 2),
metrics AS (
  SELECT CASE WHEN g.overall = 1 THEN 'overall' ELSE 'station' END AS scope,
         CASE WHEN g.overall = 1 THEN NULL ELSE g.station_id END AS station_id,
         g.model, CAST(g.horizon_hours AS INTEGER) AS horizon_hours, CAST(g.fold AS INTEGER) AS fold,
         strftime(g.lo, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS validation_start,
         strftime(g.hi, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS validation_end,
         g.rows, g.mae, g.rmse,
         CASE WHEN (CASE WHEN g.overall = 1 THEN m.mean_scale
                         ELSE coalesce(s.scale, m.mean_scale) END) <> 0
              THEN g.mae / (CASE WHEN g.overall = 1 THEN m.mean_scale
                                 ELSE coalesce(s.scale, m.mean_scale) END) END AS mase,
         g.smape
  FROM grouped g
  LEFT JOIN fold_mean m ON m.horizon_hours = g.horizon_hours AND m.fold = g.fold
  LEFT JOIN scales s ON g.overall = 0 AND s.horizon_hours = g.horizon_hours AND s.fold = g.fold
                    AND s.station_id = g.station_id
),
summary AS (
  SELECT horizon_hours, model, avg(mae) AS mae, avg(rmse) AS rmse, avg(mase) AS mase,
         avg(smape) AS smape
  FROM metrics WHERE scope = 'overall' GROUP BY 1, 2
),
ranking AS (
  SELECT station_id, avg(mae) AS mae, count(*) AS folds,
         CAST(rank() OVER (ORDER BY avg(mae)) AS INTEGER) AS rank
  FROM metrics WHERE scope = 'station' AND model = 'seasonal_naive_24h' AND horizon_hours = 24
  GROUP BY station_id
),
example AS (
  SELECT station_id, mae, median_mae FROM (
    SELECT *, median(mae) OVER () AS median_mae FROM ranking)
  ORDER BY round(abs(mae - median_mae), 9), mae, station_id LIMIT 1
)"""

ROLLING_ORIGIN_FOLDS_SQL = _with(FOLDS_CTE, """
SELECT f.horizon_hours, f.fold, f.validation_start, f.validation_end,
       count_if(a.role = 'train') AS train_rows, count_if(a.role = 'validation') AS validation_rows
FROM folds f LEFT JOIN assigned a ON a.horizon_hours = f.horizon_hours AND a.fold = f.fold
GROUP BY ALL""")
FOLD_ASSIGNMENT_SQL = _with(FOLDS_CTE, """
SELECT station_id, prediction_created_at, horizon_hours, fold, role FROM assigned""")
MASE_SCALES_SQL = _with(FOLDS_CTE, "SELECT * FROM scales")
BACKTEST_SEASONAL_NAIVE_SQL = _with(FOLDS_CTE, "SELECT * FROM metrics")
MODEL_SUMMARY_SQL = _with(FOLDS_CTE, "SELECT * FROM summary")
MAE_BY_HORIZON_SQL = _with(FOLDS_CTE, """
SELECT horizon_hours, max(CASE WHEN model = 'seasonal_naive_24h' THEN mae END) AS seasonal_naive_24h,
       max(CASE WHEN model = 'seasonal_naive_168h' THEN mae END) AS seasonal_naive_168h
FROM summary GROUP BY horizon_hours""")
IMPROVEMENT_OVER_NAIVE_SQL = _with(FOLDS_CTE, """
, best AS (SELECT horizon_hours, min(mae) AS best_naive_mae FROM summary
           WHERE model IN ('seasonal_naive_24h', 'seasonal_naive_168h') GROUP BY 1)
SELECT s.horizon_hours, s.model, s.mae, b.best_naive_mae,
       CASE WHEN b.best_naive_mae <> 0 THEN 100 * (b.best_naive_mae - s.mae) / b.best_naive_mae END
         AS improvement_pct
FROM summary s LEFT JOIN best b USING (horizon_hours)""")
STATION_MAE_RANKING_SQL = _with(FOLDS_CTE, "SELECT * FROM ranking")
MEDIAN_ERROR_STATION_SQL = _with(FOLDS_CTE, "SELECT * FROM example")
STATION_FORECAST_SCORECARD_SQL = _with(FOLDS_CTE, """
, per AS (
  SELECT station_id, horizon_hours,
         avg(CASE WHEN model = 'seasonal_naive_24h' THEN mae END) AS mae_24h,
         avg(CASE WHEN model = 'seasonal_naive_168h' THEN mae END) AS mae_168h
  FROM metrics WHERE scope = 'station' GROUP BY 1, 2),
best AS (
  SELECT *, CASE WHEN mae_24h IS NULL OR mae_168h < mae_24h THEN 'seasonal_naive_168h'
                 ELSE 'seasonal_naive_24h' END AS best_model,
         CASE WHEN mae_24h IS NULL OR mae_168h < mae_24h THEN mae_168h ELSE mae_24h END AS best_mae
  FROM per)
SELECT *, CAST(rank() OVER (PARTITION BY horizon_hours ORDER BY best_mae) AS INTEGER) AS rank
FROM best""")

FORECAST_ERROR_BY_HOUR_SQL = _with(FOLDS_CTE, """
SELECT model, CAST(horizon_hours AS INTEGER) AS horizon_hours,
       CAST(hour(timezone('Europe/Madrid', timezone('UTC',
            prediction_created_at + to_hours(CAST(horizon_hours AS BIGINT))))) AS INTEGER)
         AS target_local_hour,
       count(*) AS rows, avg(abs(a - p)) AS mae, sqrt(avg((a - p) ^ 2)) AS rmse,
       100 * avg(CASE WHEN abs(a) + abs(p) = 0 THEN 0 ELSE 2 * abs(a - p) / (abs(a) + abs(p)) END)
         AS smape
FROM preds GROUP BY 1, 2, 3""")

REFERENCE_SQL.update({
    "rolling_origin_folds": ROLLING_ORIGIN_FOLDS_SQL,
    "forecast_error_by_hour": FORECAST_ERROR_BY_HOUR_SQL,
    "fold_assignment": FOLD_ASSIGNMENT_SQL,
    "mase_scales": MASE_SCALES_SQL,
    "backtest_seasonal_naive": BACKTEST_SEASONAL_NAIVE_SQL,
    "model_summary": MODEL_SUMMARY_SQL,
    "mae_by_horizon": MAE_BY_HORIZON_SQL,
    "improvement_over_naive": IMPROVEMENT_OVER_NAIVE_SQL,
    "station_mae_ranking": STATION_MAE_RANKING_SQL,
    "median_error_station": MEDIAN_ERROR_STATION_SQL,
    "station_forecast_scorecard": STATION_FORECAST_SCORECARD_SQL,
})


# Weather and the station-hourly mart ----------------------------------------------

_VARS = ["temperature_2m", "relative_humidity_2m", "precipitation", "pressure_msl",
         "wind_speed_10m", "wind_direction_10m"]
_ARR = {v: f"CAST(json_extract(payload, '$.hourly.{v}') AS VARCHAR[])" for v in ["time"] + _VARS}
_MISSING = " OR ".join(f"{_ARR[v]} IS NULL" for v in _VARS)
_UNEQUAL = " OR ".join(f"len({_ARR[v]}) <> len({_ARR['time']})" for v in _VARS)

WEATHER_CTE = f"""
parsed AS (
  SELECT doc_id, fetched_at, request_start, request_end, request_latitude, request_longitude,
         json_valid(payload) AS ok, json_extract(payload, '$.error') AS err,
         json_extract(payload, '$.hourly') AS hourly,
         json_extract_string(payload, '$.latitude') AS plat,
         json_extract_string(payload, '$.longitude') AS plon,
         {', '.join(f"{_ARR[v]} AS a_{v}" for v in ["time"] + _VARS)}
  FROM weather_payloads
),
docs AS (
  SELECT *,
         CASE WHEN TRY_CAST(request_end AS DATE) < TRY_CAST(request_start AS DATE) THEN 'reversed_range'
              WHEN ok IS NOT TRUE THEN 'unparsable_payload'
              WHEN err IS NOT NULL AND hourly IS NULL THEN 'error_document'
              WHEN a_time IS NULL THEN 'missing_time'
              WHEN {' OR '.join(f"a_{v} IS NULL" for v in _VARS)} THEN 'missing_variable'
              WHEN {' OR '.join(f"len(a_{v}) <> len(a_time)" for v in _VARS)} THEN 'unequal_lengths'
         END AS reason
  FROM parsed
),
elements AS (
  SELECT doc_id, fetched_at, i AS pos,
         coalesce({_dec('plat')}, request_latitude) AS latitude,
         coalesce({_dec('plon')}, request_longitude) AS longitude,
         a_time[i + 1] AS t,
         {', '.join(_dec(f"a_{v}[i + 1]") + f' AS {v}' for v in _VARS)}
  FROM docs, unnest(range(len(a_time))) AS u(i)
  WHERE reason IS NULL
),
weather AS (
  SELECT CASE WHEN regexp_matches({_strip('t')}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}$')
              THEN try_strptime({_strip('t')}, '%Y-%m-%dT%H:%M') END AS observed_at,
         {', '.join(_VARS)}, latitude, longitude, 'weather_api' AS source,
         TIMESTAMP '{_INGESTED}' AS ingested_at
  FROM elements
  WHERE (CASE WHEN regexp_matches({_strip('t')}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}$')
              THEN try_strptime({_strip('t')}, '%Y-%m-%dT%H:%M') END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY observed_at ORDER BY fetched_at DESC, doc_id DESC, pos) = 1
)"""

HOURLY_MART_CTE = BOTH_CTE + "," + WEATHER_CTE + f""",
station_hourly AS (
  SELECT r.station_id, r.observed_at, r.no2_ug_m3, s.station_name, s.station_type, s.altitude_m,
         s.longitude AS station_longitude, s.latitude AS station_latitude,
         {', '.join('w.' + v for v in _VARS)}, r.source_year, r.ingested_at
  FROM readings r JOIN stations s ON r.station_id = s.station_id AND s.measures_no2
  LEFT JOIN weather w ON w.observed_at = r.observed_at
)"""

NORMALIZE_WEATHER_SQL = _with(WEATHER_CTE, "SELECT * FROM weather")
STAGE_WEATHER_SQL = NORMALIZE_WEATHER_SQL
STATION_HOURLY_MART_SQL = _with(HOURLY_MART_CTE, "SELECT * FROM station_hourly")
API_WEATHER_JOIN_SQL = _with(WEATHER_CTE, """
SELECT timezone('UTC', a.time) AS time, a.pm10, a.pm2_5, a.carbon_monoxide, a.nitrogen_dioxide,
       a.ozone, w.temperature_2m, w.wind_speed_10m
FROM air_api_hourly a JOIN weather w ON w.observed_at = timezone('UTC', a.time)""")

_CORR_COLS = ["no2_ug_m3"] + _VARS
_pairs = []
for _a in _CORR_COLS:
    for _b in _CORR_COLS:
        _r = ("1.0" if _a == _b else
              f"regr_sxy({_a}, {_b}) / sqrt(regr_sxx({_a}, {_b}) * regr_syy({_a}, {_b}))")
        _pairs.append(
            f"SELECT '{_a}' AS col_a, '{_b}' AS col_b, regr_count({_a}, {_b}) AS n, "
            f"CASE WHEN regr_count({_a}, {_b}) >= 2 AND regr_sxx({_a}, {_b}) > 0 "
            f"AND regr_syy({_a}, {_b}) > 0 THEN greatest(-1.0, least(1.0, {_r})) END AS r "
            f"FROM station_hourly")
CORRELATION_MATRIX_SQL = _with(HOURLY_MART_CTE, "\nUNION ALL\n".join(_pairs))
LINEAR_TREND_SQL = _with(HOURLY_MART_CTE, """
, geo AS (SELECT m.mean_no2, s.latitude
          FROM (SELECT station_id, avg(no2_ug_m3) AS mean_no2 FROM readings GROUP BY 1) m
          LEFT JOIN stations s ON m.station_id = s.station_id)
SELECT 'temperature' AS relation, regr_count(no2_ug_m3, temperature_2m) AS n,
       CASE WHEN regr_count(no2_ug_m3, temperature_2m) >= 2 AND regr_sxx(no2_ug_m3, temperature_2m) > 0
            THEN regr_slope(no2_ug_m3, temperature_2m) END AS slope,
       CASE WHEN regr_count(no2_ug_m3, temperature_2m) >= 2 AND regr_sxx(no2_ug_m3, temperature_2m) > 0
            THEN regr_intercept(no2_ug_m3, temperature_2m) END AS intercept
FROM station_hourly
UNION ALL
SELECT 'latitude', regr_count(mean_no2, latitude),
       CASE WHEN regr_count(mean_no2, latitude) >= 2 AND regr_sxx(mean_no2, latitude) > 0
            THEN regr_slope(mean_no2, latitude) END,
       CASE WHEN regr_count(mean_no2, latitude) >= 2 AND regr_sxx(mean_no2, latitude) > 0
            THEN regr_intercept(mean_no2, latitude) END
FROM geo""")
DESCRIBE_READINGS_SQL = _with(HOURLY_MART_CTE, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM station_hourly"
    for c in ["no2_ug_m3", "altitude_m"] + _VARS))
WEATHER_SENSITIVITY_SQL = _with(HOURLY_MART_CTE, """
SELECT station_id, regr_count(no2_ug_m3, temperature_2m) AS n_temp,
       CASE WHEN regr_count(no2_ug_m3, temperature_2m) >= 2 AND regr_sxx(no2_ug_m3, temperature_2m) > 0
                 AND regr_syy(no2_ug_m3, temperature_2m) > 0
            THEN regr_sxy(no2_ug_m3, temperature_2m)
                 / sqrt(regr_sxx(no2_ug_m3, temperature_2m) * regr_syy(no2_ug_m3, temperature_2m)) END
         AS r_temp,
       CASE WHEN regr_count(no2_ug_m3, temperature_2m) >= 2 AND regr_sxx(no2_ug_m3, temperature_2m) > 0
                 AND regr_syy(no2_ug_m3, temperature_2m) > 0
            THEN regr_sxy(no2_ug_m3, temperature_2m) / regr_sxx(no2_ug_m3, temperature_2m) END
         AS slope_temp,
       regr_count(no2_ug_m3, wind_speed_10m) AS n_wind,
       CASE WHEN regr_count(no2_ug_m3, wind_speed_10m) >= 2 AND regr_sxx(no2_ug_m3, wind_speed_10m) > 0
                 AND regr_syy(no2_ug_m3, wind_speed_10m) > 0
            THEN regr_sxy(no2_ug_m3, wind_speed_10m)
                 / sqrt(regr_sxx(no2_ug_m3, wind_speed_10m) * regr_syy(no2_ug_m3, wind_speed_10m)) END
         AS r_wind
FROM station_hourly GROUP BY station_id""")

REFERENCE_SQL.update({
    "stage_weather": STAGE_WEATHER_SQL,
    "station_hourly_mart": STATION_HOURLY_MART_SQL,
    "api_weather_join": API_WEATHER_JOIN_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "linear_trend": LINEAR_TREND_SQL,
    "describe_readings": DESCRIBE_READINGS_SQL,
    "weather_sensitivity": WEATHER_SENSITIVITY_SQL,
})


# Further exploratory and report tables ----------------------------------------------

UNRELIABLE_STATIONS_SQL = _with(CELLS_CTE, """
, rates AS (
  SELECT station_id, hour, {pct} AS percent
  FROM (SELECT station_id, hour, count_if(flag = 'N') AS n_invalid, count_if(flag = 'V') AS n_valid
        FROM cells GROUP BY station_id, hour))
SELECT station_id, max(percent) AS max_percent, count_if(percent > 10) AS hours_above
FROM rates GROUP BY station_id HAVING max(percent) > 10""".replace(
    "{pct}", _percent("n_invalid", "n_invalid + n_valid")))
TOP_PERIODS_SQL = _with(READINGS_CTE, """
, h AS (SELECT hour(local_time) AS hour, avg(no2_ug_m3) AS mean_no2 FROM local_readings GROUP BY 1),
d AS (SELECT CAST(local_time AS DATE) AS obs_date, avg(no2_ug_m3) AS mean_no2
      FROM local_readings GROUP BY 1)
SELECT 'hour' AS kind, CAST(row_number() OVER (ORDER BY mean_no2 DESC, hour) AS INTEGER) AS rank,
       CAST(hour AS VARCHAR) AS period, mean_no2
FROM h QUALIFY row_number() OVER (ORDER BY mean_no2 DESC, hour) <= 4
UNION ALL
SELECT 'date', CAST(row_number() OVER (ORDER BY mean_no2 DESC, obs_date) AS INTEGER),
       strftime(obs_date, '%Y-%m-%d'), mean_no2
FROM d QUALIFY row_number() OVER (ORDER BY mean_no2 DESC, obs_date) <= 2""")
ENRICH_WITH_TEMPERATURE_SQL = _with(LEGACY_CTE + "," + STATIONS_CTE, """
, t AS (SELECT TRY_CAST(date AS DATE) AS t_date, hour AS t_label, min(temp) AS temp
        FROM city_temperatures GROUP BY 1, 2)
SELECT l.source_file, l.line_number, l.station_id, l.time, l.value, t.temp, s.station_name,
       s.station_type, s.altitude_m, s.longitude, s.latitude
FROM legacy l
LEFT JOIN t ON t.t_date = CAST(l.time AS DATE) AND t.t_label = hour(l.time) + 1
LEFT JOIN stations s ON s.station_id = l.station_id""")
_CITY = """
, t AS (SELECT CAST(date AS DATE) + to_hours(hour - 1) AS local_hour, min(temp) AS temp
        FROM city_temperatures WHERE TRY_CAST(date AS DATE) IS NOT NULL
          AND hour BETWEEN 1 AND 24 GROUP BY 1),
city AS (
  SELECT m.local_hour, m.no2_mean, t.temp, hour(m.local_hour) AS hour,
         dayname(m.local_hour) AS day_name
  FROM (SELECT local_time AS local_hour, {mean} AS no2_mean FROM local_readings GROUP BY 1) m
  LEFT JOIN t ON m.local_hour = t.local_hour),
split AS (
  SELECT *, CASE WHEN i < n * 7 // 10 THEN 'train' WHEN i < n * 9 // 10 THEN 'validation'
                 ELSE 'test' END AS role
  FROM (SELECT *, row_number() OVER (ORDER BY local_hour) - 1 AS i, count(*) OVER () AS n FROM city))
""".replace("{mean}", _mean2("no2_ug_m3"))
CHRONOLOGICAL_SPLIT_SQL = _with(READINGS_CTE, _CITY + """
SELECT local_hour, no2_mean, temp, hour, day_name, role FROM split""")
WEEKDAY_MEAN_BASELINE_SQL = _with(READINGS_CTE, _CITY + """
, base AS (SELECT day_name, avg(no2_mean) AS baseline FROM split WHERE role = 'train' GROUP BY 1)
SELECT v.day_name, any_value(b.baseline) AS baseline, count(*) AS rows,
       avg(abs(v.no2_mean - b.baseline)) AS mae, avg((v.no2_mean - b.baseline) ^ 2) AS mse
FROM split v LEFT JOIN base b USING (day_name) WHERE v.role = 'validation' GROUP BY v.day_name""")
DATASET_SUMMARY_SQL = _with(FOLDS_CTE, """
SELECT (SELECT count(*) FROM readings) AS observation_rows,
       (SELECT count(*) FROM stations) AS station_catalogue_rows,
       (SELECT count(DISTINCT station_id) FROM readings) AS observation_stations,
       (SELECT strftime(min(observed_at), '%Y-%m-%dT%H:%M:%S') || '+00:00' FROM readings)
         AS observation_start,
       (SELECT strftime(max(observed_at), '%Y-%m-%dT%H:%M:%S') || '+00:00' FROM readings)
         AS observation_end,
       (SELECT count(DISTINCT station_id) FROM metrics WHERE scope = 'station')
         AS backtest_station_count,
       (SELECT station_id FROM example) AS example_station_id""")
CHECK_FRESHNESS_SQL = _with(READINGS_CTE + "," + WEATHER_CTE, f"""
, loads AS (SELECT 'readings' AS table_name, max(ingested_at) AS max_loaded_at FROM readings
            UNION ALL SELECT 'weather', max(ingested_at) FROM weather)
SELECT table_name, max_loaded_at,
       date_diff('second', max_loaded_at, TIMESTAMP '{_INGESTED}' + INTERVAL 20 DAY) / 3600.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN date_diff('second', max_loaded_at, TIMESTAMP '{_INGESTED}' + INTERVAL 20 DAY) > 45 * 86400
              THEN 'error'
            WHEN date_diff('second', max_loaded_at, TIMESTAMP '{_INGESTED}' + INTERVAL 20 DAY) > 14 * 86400
              THEN 'warn'
            ELSE 'pass' END AS status
FROM loads""")

REFERENCE_SQL.update({
    "unreliable_stations": UNRELIABLE_STATIONS_SQL,
    "top_periods": TOP_PERIODS_SQL,
    "enrich_with_temperature": ENRICH_WITH_TEMPERATURE_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "weekday_mean_baseline": WEEKDAY_MEAN_BASELINE_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "check_freshness": CHECK_FRESHNESS_SQL,
})


# Monitoring --------------------------------------------------------------------------

ANNUAL_LIMIT_REPORT_SQL = _with(READINGS_CTE, """
, years AS (
  SELECT station_id, year(local_time)::INTEGER AS year, count(*) AS valid_hours, avg(no2_ug_m3) AS mean_no2,
         max(no2_ug_m3) AS max_no2, count(*) FILTER (no2_ug_m3 > 200) AS hours_over
  FROM local_readings WHERE station_id IS NOT NULL GROUP BY 1, 2),
covered AS (
  SELECT *, 100.0 * valid_hours / (24 * (make_date(year + 1, 1, 1) - make_date(year, 1, 1))) AS coverage_percent
  FROM years)
SELECT station_id, year, valid_hours, coverage_percent, mean_no2, max_no2, hours_over,
       CASE WHEN hours_over > 18 THEN 'exceeded' WHEN coverage_percent < 90 THEN 'incomplete'
            WHEN round(mean_no2, 9) > 40 THEN 'exceeded' ELSE 'met' END AS status
FROM covered""")
DAILY_MEANS_CTE = READINGS_CTE + """,
daily AS (
  SELECT station_id, CAST(local_time AS DATE) AS d, avg(no2_ug_m3) AS value
  FROM local_readings WHERE station_id IS NOT NULL GROUP BY 1, 2)"""
EVENT_DAY_IMPACT_SQL = _with(DAILY_MEANS_CTE, """
, marked AS (
  SELECT *, strftime(d, '%m-%d') IN ('01-01', '01-06', '05-01', '08-15', '10-12', '11-01', '12-06', '12-08',
                                     '12-25') AS event FROM daily),
compared AS (
  SELECT e.station_id, e.d AS event_date, e.value AS event_mean, count(n.d) AS normal_days, avg(n.value) AS normal_mean
  FROM marked e LEFT JOIN marked n ON n.station_id = e.station_id AND NOT n.event
       AND abs(n.d - e.d) <= 28 AND (n.d - e.d) % 7 = 0
  WHERE e.event GROUP BY 1, 2, 3)
SELECT *, event_mean - normal_mean AS difference,
       CASE WHEN normal_mean <> 0 THEN 100 * (event_mean - normal_mean) / normal_mean END AS percent
FROM compared""")
SEASONAL_DECOMPOSITION_SQL = _with(DAILY_MEANS_CTE, """
, trended AS (
  SELECT a.station_id, a.d, a.value, CASE WHEN count(*) = 7 THEN avg(b.value) END AS trend
  FROM daily a JOIN daily b ON a.station_id = b.station_id AND abs(a.d - b.d) <= 3 GROUP BY 1, 2, 3),
weekdays AS (
  SELECT station_id, dayofweek(d) AS wd, avg(value - trend) AS w FROM trended WHERE trend IS NOT NULL GROUP BY 1, 2),
centers AS (SELECT station_id, avg(w) AS center FROM weekdays GROUP BY 1 HAVING count(*) = 7)
SELECT t.station_id, t.d AS obs_date, t.value, t.trend, w.w - c.center AS seasonal,
       t.value - t.trend - (w.w - c.center) AS residual
FROM trended t LEFT JOIN weekdays w ON w.station_id = t.station_id AND w.wd = dayofweek(t.d)
LEFT JOIN centers c ON c.station_id = t.station_id""")
SENSOR_OUTAGES_SQL = _with(READINGS_CTE, """
, rejected AS MATERIALIZED (
  SELECT DISTINCT station_id, observed_at FROM cells
  WHERE NOT coalesce(flag = 'V' AND value >= 0, false) AND observed_at IS NOT NULL),
gaps AS MATERIALIZED (
  SELECT station_id, observed_at AS t, lead(observed_at) OVER w AS next_t, no2_ug_m3 AS v, lead(no2_ug_m3) OVER w AS next_v
  FROM readings WHERE station_id IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
  QUALIFY next_t > t + INTERVAL 1 HOUR),
hours AS (
  SELECT *, unnest(generate_series(t + INTERVAL 1 HOUR, next_t - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM gaps),
outages AS (
  SELECT g.station_id, min(h) AS started_at, max(h) AS ended_at, count(*) AS hours, v, next_v,
         count(r.observed_at) AS rejected_hours
  FROM hours g LEFT JOIN rejected r ON r.station_id = g.station_id AND r.observed_at = g.h
  GROUP BY g.station_id, t, v, next_v)
SELECT station_id, started_at, ended_at, hours, v AS value_before, next_v AS value_after, rejected_hours,
       CASE WHEN rejected_hours = hours THEN 'rejected' WHEN rejected_hours = 0 THEN 'missing' ELSE 'mixed' END AS cause
FROM outages""")
READING_REVISIONS_SQL = _with(CELLS_CTE, f"""
, points AS (SELECT DISTINCT source_file, line_number, {_strip('punto_muestreo')} AS punto_muestreo FROM aq_day_records),
ends AS (
  SELECT p.punto_muestreo, c.obs_date, c.hour, count(*) AS deliveries,
         first(struct_pack(v := c.value, f := c.flag) ORDER BY c.source_file, c.line_number) AS a,
         last(struct_pack(v := c.value, f := c.flag) ORDER BY c.source_file, c.line_number) AS b,
         max(c.source_file) AS last_source_file
  FROM cells c JOIN points p USING (source_file, line_number)
  WHERE p.punto_muestreo IS NOT NULL AND c.obs_date IS NOT NULL GROUP BY 1, 2, 3),
judged AS (
  SELECT *, coalesce(a.f = 'V' AND a.v >= 0, false) AS was, coalesce(b.f = 'V' AND b.v >= 0, false) AS is_now FROM ends)
SELECT punto_muestreo, obs_date, hour, deliveries, a.v, a.f, b.v, b.f, last_source_file, b.v - a.v AS difference,
       CASE WHEN is_now AND NOT was THEN 'gained' WHEN was AND NOT is_now THEN 'lost' ELSE 'none' END
FROM judged WHERE a.v IS DISTINCT FROM b.v OR a.f IS DISTINCT FROM b.f""")

_LIMITS = {"no2": (8, [10, 25, 60, 100, 150]), "o3": (14, [60, 100, 120, 160, 180]),
           "so2": (1, [20, 40, 125, 190, 275]), "pm10": (10, [15, 45, 120, 195, 270]),
           "pm2_5": (9, [5, 15, 50, 90, 140])}
AIR_QUALITY_INDEX_SQL = _with(_cells_cte("8, 14, 1, 10, 9"), f"""
, points AS (SELECT DISTINCT source_file, line_number, {_dec('magnitud')} AS code FROM aq_day_records),
latest AS (
  SELECT station_id, observed_at, code, value FROM cells JOIN points USING (source_file, line_number)
  WHERE flag = 'V' AND value >= 0 AND observed_at IS NOT NULL AND station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, observed_at, code ORDER BY source_file DESC, line_number DESC) = 1),
limits (name, place, code, bounds) AS (
  VALUES {', '.join(f"('{n}', {i}, {c}, {b})" for i, (n, (c, b)) in enumerate(_LIMITS.items()))}),
judged AS (SELECT *, 1 + len(list_filter(bounds, lambda b: value > b)) AS level FROM latest JOIN limits USING (code))
SELECT station_id, observed_at, {', '.join(f"max(value) FILTER (name = '{n}')" for n in _LIMITS)},
       max(level), first(name ORDER BY level DESC, place) FROM judged GROUP BY 1, 2""")
POLLUTION_ROSE_SQL = _with(HOURLY_MART_CTE, """
, winds AS (
  SELECT station_id, no2_ug_m3 AS v, wind_speed_10m AS s, ((wind_direction_10m % 360) + 360) % 360 AS d
  FROM station_hourly WHERE wind_direction_10m IS NOT NULL AND wind_speed_10m IS NOT NULL),
placed AS (
  SELECT station_id, v, (s >= 5)::INT + (s >= 10)::INT + (s >= 20)::INT AS speed_band,
         CASE WHEN d < 22.5 THEN 'N' WHEN d < 67.5 THEN 'NE' WHEN d < 112.5 THEN 'E' WHEN d < 157.5 THEN 'SE'
              WHEN d < 202.5 THEN 'S' WHEN d < 247.5 THEN 'SW' WHEN d < 292.5 THEN 'W' WHEN d < 337.5 THEN 'NW'
              ELSE 'N' END AS sector FROM winds),
totals AS (SELECT station_id, sum(v) AS total FROM placed GROUP BY 1)
SELECT p.station_id, sector, speed_band, count(*) AS hours, avg(v) AS mean_no2, 100 * sum(v) / nullif(any_value(total), 0)
FROM placed p JOIN totals t ON t.station_id IS NOT DISTINCT FROM p.station_id GROUP BY 1, 2, 3""")
SENSOR_DRIFT_SQL = _with(READINGS_CTE, """
, compared AS (
  SELECT a.station_id, a.local_time, any_value(a.no2_ug_m3) AS v, median(b.no2_ug_m3) AS reference
  FROM local_readings a JOIN readings b ON a.observed_at = b.observed_at AND a.station_id <> b.station_id
  GROUP BY a.station_id, a.observed_at, a.local_time),
monthly AS (
  SELECT station_id, CAST(date_trunc('month', local_time) AS DATE) AS month, count(*) AS hours, avg(v) AS mean_no2,
         avg(v - reference) AS mean_difference FROM compared GROUP BY 1, 2)
SELECT m.*, m.mean_difference - p.mean_difference FROM monthly m
LEFT JOIN monthly p ON p.station_id = m.station_id AND p.month + INTERVAL 1 YEAR = m.month""")
EXTRACT_READINGS_SQL = _with(BOTH_CTE, """
SELECT r.station_id, row_number() OVER (PARTITION BY r.station_id ORDER BY r.observed_at) AS line, s.station_name,
       r.observed_at, r.local_time, r.no2_ug_m3
FROM local_readings r LEFT JOIN stations s ON s.station_id = r.station_id
WHERE r.station_id IS NOT NULL AND r.local_time >= '2024-10-01' AND r.local_time < '2025-01-01'""")

REFERENCE_SQL.update({
    "air_quality_index": AIR_QUALITY_INDEX_SQL,
    "pollution_rose": POLLUTION_ROSE_SQL,
    "sensor_drift": SENSOR_DRIFT_SQL,
    "extract_readings": EXTRACT_READINGS_SQL,
    "annual_limit_report": ANNUAL_LIMIT_REPORT_SQL,
    "event_day_impact": EVENT_DAY_IMPACT_SQL,
    "seasonal_decomposition": SEASONAL_DECOMPOSITION_SQL,
    "sensor_outages": SENSOR_OUTAGES_SQL,
    "reading_revisions": READING_REVISIONS_SQL,
})
