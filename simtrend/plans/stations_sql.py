"""Reference SQL (DuckDB dialect) for the station jobs, as independent checks."""

# Shared fragments -----------------------------------------------------------

DISTINCT_LINES = "SELECT DISTINCT file_name, line_no, line FROM station_lines"

# Standard fields: runs of characters other than space, tab, LF, CR, FF, VT.
_FIELDS = r"regexp_extract_all(line, '[^ \t\n\r\f\v]+')"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _num(x: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') "
        f"THEN TRY_CAST({x} AS DECIMAL(38,10)) END"
    )


def _reading(value: str, flag: str) -> str:
    num = _num(value)
    return (
        f"CASE WHEN {num} IS NOT NULL AND {num} NOT IN (999, 999.9) AND {flag} IS DISTINCT FROM '9' "
        f"THEN TRY_CAST({num} AS DECIMAL(9,2)) END"
    )


CLASSIFIED = f"""
SELECT *, CASE WHEN len(f) = 0 THEN 'blank' WHEN len(f) <> 15 THEN 'field_count'
               WHEN obs_date IS NULL THEN 'bad_date' END AS reason
FROM (
  SELECT *, TRY(make_date(year, month, day)) AS obs_date FROM (
    SELECT *, {_int('f[2]')} AS year, {_int('f[3]')} AS month, {_int('f[4]')} AS day
    FROM (SELECT *, {_FIELDS} AS f FROM ({DISTINCT_LINES}) l) a
  ) b
) c
"""

RECORDS = f"""
SELECT file_name, line_no, f[1] AS station, year, month, day, f[5] AS extra_4,
       {_reading('f[6]', 'f[7]')} AS tmin, f[7] AS tmin_flag,
       {_reading('f[8]', 'f[9]')} AS tmean, f[9] AS tmean_flag,
       {_reading('f[10]', 'f[11]')} AS tmax, f[11] AS tmax_flag,
       f[12] AS extra_11, f[13] AS extra_12, f[14] AS extra_13, f[15] AS extra_14,
       obs_date, f[6] AS tmin_text
FROM ({CLASSIFIED}) x WHERE reason IS NULL
"""

# Legacy fields: Java-style trim, triple then double spaces to one, split on one space.
_TRIM_CHARS = " || ".join(f"chr({c})" for c in range(1, 33))
LEGACY_FIELDS = f"string_split(replace(replace(trim(line, {_TRIM_CHARS}), '   ', ' '), '  ', ' '), ' ')"

MONTHLY_TMEAN = f"""
SELECT station, year, month, count(tmean)::BIGINT AS n, sum(tmean)::DOUBLE / count(tmean) AS mean
FROM ({RECORDS}) r WHERE tmean IS NOT NULL GROUP BY station, year, month
"""

AUGUST_STANDARD = f"""
SELECT year, station, count(*)::BIGINT AS n, sum(tmin)::DOUBLE / count(*) AS mean
FROM ({RECORDS}) r WHERE month = 8 AND tmin IS NOT NULL GROUP BY year, station
"""

LONG_READINGS = f"""
SELECT station, obs_date, 'tmin' AS measure, tmin AS value FROM ({RECORDS}) r WHERE tmin IS NOT NULL
UNION ALL SELECT station, obs_date, 'tmean', tmean FROM ({RECORDS}) r WHERE tmean IS NOT NULL
UNION ALL SELECT station, obs_date, 'tmax', tmax FROM ({RECORDS}) r WHERE tmax IS NOT NULL
"""

SUMMARY = "count(value)::BIGINT AS n, min(value)::DOUBLE AS min, sum(value)::DOUBLE / count(value) AS mean, max(value)::DOUBLE AS max"

# Queries ------------------------------------------------------------------

INGEST_STATION_RECORDS = f"""
SELECT file_name, line_no, station, year, month, day, extra_4, tmin, tmin_flag, tmean, tmean_flag,
       tmax, tmax_flag, extra_11, extra_12, extra_13, extra_14
FROM ({RECORDS}) r
"""

MALFORMED_STATION_LINES = f"SELECT file_name, line_no, line, reason FROM ({CLASSIFIED}) c WHERE reason IS NOT NULL"

STATION_FIELD_COUNTS = f"""
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE n = 14)::BIGINT AS legacy_14,
       count(*) FILTER (WHERE n = 15)::BIGINT AS legacy_15,
       count(*) FILTER (WHERE n = 16)::BIGINT AS legacy_16,
       count(*) FILTER (WHERE n NOT IN (14, 15, 16))::BIGINT AS legacy_other,
       count(*) FILTER (WHERE len({_FIELDS}) = 15)::BIGINT AS standard_15
FROM (SELECT *, len({LEGACY_FIELDS}) AS n FROM ({DISTINCT_LINES}) l) x
GROUP BY file_name
"""

STATION_QUALITY_SUMMARY = f"""
SELECT l.file_name, l.lines, coalesce(m.malformed, 0) AS malformed, coalesce(r.records, 0) AS records,
       coalesce(r.valid_tmin, 0) AS valid_tmin, coalesce(r.valid_tmean, 0) AS valid_tmean,
       coalesce(r.valid_tmax, 0) AS valid_tmax, coalesce(r.sentinel_tmin, 0) AS sentinel_tmin,
       coalesce(r.flagged_tmin, 0) AS flagged_tmin
FROM (SELECT file_name, count(*)::BIGINT AS lines FROM ({DISTINCT_LINES}) d GROUP BY file_name) l
LEFT JOIN (SELECT file_name, count(*)::BIGINT AS malformed FROM ({CLASSIFIED}) c
           WHERE reason IS NOT NULL GROUP BY file_name) m USING (file_name)
LEFT JOIN (SELECT file_name, count(*)::BIGINT AS records,
                  count(tmin)::BIGINT AS valid_tmin, count(tmean)::BIGINT AS valid_tmean,
                  count(tmax)::BIGINT AS valid_tmax,
                  count(*) FILTER (WHERE {_num('tmin_text')} IN (999, 999.9))::BIGINT AS sentinel_tmin,
                  count(*) FILTER (WHERE tmin_flag = '9')::BIGINT AS flagged_tmin
           FROM ({RECORDS}) x GROUP BY file_name) r USING (file_name)
"""

DUPLICATE_STATION_DAYS = f"""
SELECT station, obs_date, count(*)::BIGINT AS records,
       count(DISTINCT {{'e4': extra_4, 'a': tmin, 'af': tmin_flag, 'b': tmean, 'bf': tmean_flag,
                        'c': tmax, 'cf': tmax_flag, 'e11': extra_11, 'e12': extra_12,
                        'e13': extra_13, 'e14': extra_14}}) > 1 AS conflicting
FROM ({RECORDS}) r GROUP BY station, obs_date HAVING count(*) > 1
"""

AUGUST_STATION_MEANS = f"""
SELECT year, 8 AS month, station, n, mean, printf('(((%d,8),%s),%.6f)', year, station, mean) AS line
FROM (
  SELECT year, station, count(*)::BIGINT AS n, sum(value)::DOUBLE / count(*) AS mean FROM (
    SELECT f[1] AS station, {_int('f[2]')} AS year, {_num('f[6]')} AS value
    FROM (SELECT {LEGACY_FIELDS} AS f FROM ({DISTINCT_LINES}) l) x
    WHERE len(f) = 15 AND f[3] = '8' AND f[6] <> '999' AND f[7] <> '9'
  ) y WHERE year IS NOT NULL AND value IS NOT NULL
  GROUP BY year, station
) z
"""

AUGUST_STATION_MEANS_STANDARD = AUGUST_STANDARD

AUGUST_TMIN_VARIANCE = f"""
SELECT year, station, count(*)::BIGINT AS n, sum(tmin)::DOUBLE / count(*) AS mean,
       var_pop(tmin::DOUBLE) AS variance
FROM ({RECORDS}) r WHERE month = 8 AND tmin IS NOT NULL GROUP BY year, station
"""

STATION_MONTHLY_TMAX = f"""
SELECT station, year, month, n, mean, printf('((%s,(%d,%d)),%.6f)', station, year, month, mean) AS line
FROM (
  SELECT station, year, month, count(*)::BIGINT AS n, sum(value)::DOUBLE / count(*) AS mean FROM (
    SELECT f[1] AS station, {_int('f[2]')} AS year, {_int('f[3]')} AS month, {_num('f[10]')} AS value
    FROM (SELECT {LEGACY_FIELDS} AS f FROM ({DISTINCT_LINES}) l
          WHERE file_name = 'f' || (SELECT min(station) FROM stations) || '.dat') x
    WHERE len(f) = 15 AND f[10] <> '999' AND f[11] <> '9'
  ) y WHERE year IS NOT NULL AND month IS NOT NULL AND value IS NOT NULL
  GROUP BY station, year, month
) z
"""

MONTHLY_TMAX_ALL_STATIONS = f"""
SELECT station, year, month, count(*)::BIGINT AS n, sum(tmax)::DOUBLE / count(*) AS mean,
       min(tmax)::DOUBLE AS min, max(tmax)::DOUBLE AS max
FROM ({RECORDS}) r WHERE tmax IS NOT NULL GROUP BY station, year, month
"""

GROUP_READINGS = f"""
SELECT station, year, month, list_sort(list(tmin)) AS readings
FROM ({RECORDS}) r WHERE tmin IS NOT NULL GROUP BY station, year, month
"""

STATION_COVERAGE = f"""
SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(DISTINCT obs_date)::BIGINT AS days, count(*)::BIGINT AS records
FROM ({RECORDS}) r WHERE tmax IS NOT NULL GROUP BY station
"""

MISSING_MONTHS = f"""
WITH present AS (
  SELECT DISTINCT station, date_trunc('month', obs_date)::DATE AS month_start
  FROM ({RECORDS}) r WHERE tmax IS NOT NULL
), span AS (
  SELECT station, min(month_start) AS lo, max(month_start) AS hi FROM present GROUP BY station
), months AS (
  SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month_start FROM span
)
SELECT station, month_start FROM months
EXCEPT SELECT station, month_start FROM present
"""

STATION_WINDOW_STATS = f"""
WITH lr AS ({LONG_READINGS}),
w AS (
  SELECT 'day' AS unit, station, measure, obs_date AS window_start, value FROM lr
  UNION ALL SELECT 'week', station, measure, date_trunc('week', obs_date)::DATE, value FROM lr
  UNION ALL SELECT 'month', station, measure, date_trunc('month', obs_date)::DATE, value FROM lr
  UNION ALL SELECT 'year', station, measure, date_trunc('year', obs_date)::DATE, value FROM lr
)
SELECT unit, station, measure, window_start, {SUMMARY} FROM w GROUP BY unit, station, measure, window_start
"""

PERIODIC_PROFILE = f"""
WITH lr AS ({LONG_READINGS}),
s AS (
  SELECT station, 'month' AS slot_type, month(obs_date)::INT AS slot, measure, value FROM lr
  UNION ALL SELECT station, 'week', week(obs_date)::INT, measure, value FROM lr
  UNION ALL SELECT station, 'weekday', isodow(obs_date)::INT, measure, value FROM lr
)
SELECT station, slot_type, slot, measure, {SUMMARY} FROM s GROUP BY station, slot_type, slot, measure
"""

ROLLING_MEAN = f"""
WITH daily AS (
  SELECT station, obs_date, count(tmean) AS n_day, sum(tmean) AS sum_day
  FROM ({RECORDS}) r WHERE tmean IS NOT NULL GROUP BY station, obs_date
)
SELECT station, obs_date,
       sum(n_day) OVER w::BIGINT AS n,
       (sum(sum_day) OVER w)::DOUBLE / sum(n_day) OVER w AS mean
FROM daily
WINDOW w AS (PARTITION BY station ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

SPREAD = "count(*)::BIGINT AS stations, avg(mean) AS mean, min(mean) AS min, max(mean) AS max, stddev_pop(mean) AS stddev"

CROSS_STATION_SUMMARY = f"SELECT year, month, {SPREAD} FROM ({MONTHLY_TMEAN}) m GROUP BY year, month"

AUGUST_CROSS_STATION_LEVEL = f"SELECT year, {SPREAD} FROM ({AUGUST_STANDARD}) a GROUP BY year"

MONTH_OVER_MONTH = f"""
WITH m AS (SELECT station, make_date(year, month, 1) AS month_start, mean FROM ({MONTHLY_TMEAN}) x)
SELECT cur.station, cur.month_start, cur.mean, cur.mean - prev.mean AS delta
FROM m cur LEFT JOIN m prev
  ON prev.station = cur.station AND prev.month_start = (cur.month_start - INTERVAL 1 MONTH)::DATE
"""

SAME_MONTH_TREND = f"""
SELECT station, month, count(*)::BIGINT AS years,
       CASE WHEN var_pop(year::DOUBLE) > 0 THEN regr_slope(mean, year::DOUBLE) END AS slope,
       stddev_pop(mean) AS stddev
FROM ({MONTHLY_TMEAN}) m GROUP BY station, month
"""

MONTHLY_ANOMALIES = f"""
WITH m AS ({MONTHLY_TMEAN}),
normal AS (SELECT station, month, avg(mean) AS normal FROM m GROUP BY station, month)
SELECT m.station, m.year, m.month, m.mean, n.normal, m.mean - n.normal AS anomaly
FROM m JOIN normal n USING (station, month)
"""

STATION_WARMING_TREND = f"""
SELECT station, count(*)::BIGINT AS months, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN var_pop(t) > 0 THEN 10 * regr_slope(anomaly, t) END AS slope_per_decade
FROM (SELECT *, year + (month - 1) / 12.0 AS t FROM ({MONTHLY_ANOMALIES}) a) x
GROUP BY station
"""

ORPHAN_STATION_FILES = f"""
SELECT 'no_file' AS kind, file_name, station, 0::BIGINT AS lines FROM stations
WHERE file_name NOT IN (SELECT file_name FROM station_lines)
UNION ALL
SELECT 'no_inventory' AS kind, file_name, NULL::VARCHAR AS station, count(*)::BIGINT AS lines
FROM ({DISTINCT_LINES}) l WHERE file_name NOT IN (SELECT file_name FROM stations)
GROUP BY file_name
"""

ELEVATION_LAPSE_RATE = f"""
WITH normals AS (SELECT station, month, avg(mean) AS normal FROM ({MONTHLY_TMEAN}) m GROUP BY station, month),
j AS (SELECT n.month, n.normal, s.elevation_m / 1000.0 AS km
      FROM normals n JOIN stations s USING (station) WHERE s.elevation_m IS NOT NULL)
SELECT month, count(*)::BIGINT AS stations,
       CASE WHEN var_pop(km) > 0 THEN regr_slope(normal, km) END AS slope_per_km,
       CASE WHEN var_pop(km) > 0 THEN regr_intercept(normal, km) END AS sea_level_normal
FROM j GROUP BY month
"""

STATION_RECORD_GAPS = f"""
SELECT station, obs_date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - obs_date - 1)::INT AS days
FROM (
  SELECT station, obs_date, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS next_date
  FROM (SELECT DISTINCT station, obs_date FROM ({RECORDS}) r) d
) x WHERE next_date - obs_date > 1
"""

STATION_YEARLY_EXTREMES = f"""
WITH r AS ({RECORDS}),
hot AS (SELECT station, year, max(tmax)::DOUBLE AS tmax, arg_min(obs_date, (-tmax, obs_date)) AS hottest_date
        FROM r WHERE tmax IS NOT NULL GROUP BY station, year),
cold AS (SELECT station, year, min(tmin)::DOUBLE AS tmin, arg_min(obs_date, (tmin, obs_date)) AS coldest_date
         FROM r WHERE tmin IS NOT NULL GROUP BY station, year)
SELECT coalesce(hot.station, cold.station) AS station, coalesce(hot.year, cold.year) AS year,
       hot.tmax, hot.hottest_date, cold.tmin, cold.coldest_date
FROM hot FULL JOIN cold ON hot.station = cold.station AND hot.year = cold.year
"""

STATION_FILE_MISMATCH = f"""
SELECT r.file_name,
       coalesce(s.station, nullif(regexp_extract(r.file_name, '^f(.+)[.]dat$', 1), '')) AS file_station,
       r.station, count(*)::BIGINT AS records
FROM ({RECORDS}) r LEFT JOIN stations s USING (file_name)
WHERE r.station IS DISTINCT FROM coalesce(s.station, nullif(regexp_extract(r.file_name, '^f(.+)[.]dat$', 1), ''))
GROUP BY ALL
"""

QUERIES = {
    "station_file_mismatch": STATION_FILE_MISMATCH,
    "station_yearly_extremes": STATION_YEARLY_EXTREMES,
    "station_record_gaps": STATION_RECORD_GAPS,
    "orphan_station_files": ORPHAN_STATION_FILES,
    "elevation_lapse_rate": ELEVATION_LAPSE_RATE,
    "ingest_station_records": INGEST_STATION_RECORDS,
    "malformed_station_lines": MALFORMED_STATION_LINES,
    "station_field_counts": STATION_FIELD_COUNTS,
    "station_quality_summary": STATION_QUALITY_SUMMARY,
    "duplicate_station_days": DUPLICATE_STATION_DAYS,
    "august_station_means": AUGUST_STATION_MEANS,
    "august_station_means_standard": AUGUST_STATION_MEANS_STANDARD,
    "august_tmin_variance": AUGUST_TMIN_VARIANCE,
    "station_monthly_tmax": STATION_MONTHLY_TMAX,
    "monthly_tmax_all_stations": MONTHLY_TMAX_ALL_STATIONS,
    "group_readings": GROUP_READINGS,
    "station_coverage": STATION_COVERAGE,
    "missing_months": MISSING_MONTHS,
    "station_window_stats": STATION_WINDOW_STATS,
    "periodic_profile": PERIODIC_PROFILE,
    "rolling_mean": ROLLING_MEAN,
    "cross_station_summary": CROSS_STATION_SUMMARY,
    "august_cross_station_level": AUGUST_CROSS_STATION_LEVEL,
    "month_over_month": MONTH_OVER_MONTH,
    "same_month_trend": SAME_MONTH_TREND,
    "monthly_anomalies": MONTHLY_ANOMALIES,
    "station_warming_trend": STATION_WARMING_TREND,
}
