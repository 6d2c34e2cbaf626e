"""Reference SQL (DuckDB dialect) for the climate jobs, as independent checks."""

from simtrend.plans import hourly_sql, stations_sql

STATION_CLIMATE_INDICES = f"""
WITH d AS (SELECT station, year, obs_date, min(tmin) AS low, max(tmax) AS high
           FROM ({stations_sql.RECORDS}) r GROUP BY ALL)
SELECT station, year, count(low)::BIGINT AS low_days, count(high)::BIGINT AS high_days,
       count(*) FILTER (low < 0)::BIGINT AS frost_days, count(*) FILTER (high < 0)::BIGINT AS icing_days,
       count(*) FILTER (high > 25)::BIGINT AS summer_days, count(*) FILTER (low > 20)::BIGINT AS tropical_nights,
       max(obs_date) FILTER (low < 0 AND obs_date < make_date(year, 7, 1)) AS last_spring_frost,
       min(obs_date) FILTER (low < 0 AND obs_date >= make_date(year, 7, 1)) AS first_autumn_frost
FROM d WHERE low IS NOT NULL OR high IS NOT NULL GROUP BY station, year
"""

CROSS_STATION_WINDOWS = f"""
SELECT unit, measure, window_start, {stations_sql.SPREAD} FROM (
  SELECT unit, measure, window_start::TIMESTAMP AS window_start, mean FROM ({stations_sql.STATION_WINDOW_STATS}) s
  UNION ALL SELECT unit, 'temp', window_start::TIMESTAMP, mean FROM ({hourly_sql.HOURLY_WINDOW_STATS}) h WHERE unit = 'hour'
) x GROUP BY unit, measure, window_start
"""

REGIONAL_TEMPERATURE_INDEX = f"""
WITH a AS (
  SELECT m.*, floor(s.lat / 5) AS y, floor(s.lon / 5) AS x
  FROM ({stations_sql.MONTHLY_ANOMALIES}) m JOIN (SELECT DISTINCT station, lat, lon FROM stations) s USING (station)
  WHERE s.lat >= -90 AND s.lat < 90 AND s.lon >= -180 AND s.lon < 180
), c AS (SELECT year, month, y, x, avg(anomaly) AS anomaly, cos(radians(y * 5 + 2.5)) AS w FROM a GROUP BY ALL
), r AS (SELECT year, month, sum(w * anomaly) / sum(w) AS anomaly FROM c GROUP BY ALL)
SELECT r.year, count(*)::BIGINT AS months,
       (SELECT count(DISTINCT station) FROM a WHERE a.year = r.year)::BIGINT AS stations, avg(r.anomaly) AS anomaly
FROM r GROUP BY r.year
"""

# Every split of a station's years, with both sides' averages taken anew.
STATION_BREAK_TEST = f"""
WITH y AS (SELECT station, year, avg(anomaly) AS y FROM ({stations_sql.MONTHLY_ANOMALIES}) a GROUP BY ALL),
d AS (SELECT a.station, a.year, any_value(a.y) - avg(b.y) AS d FROM y a JOIN y b ON a.year = b.year AND a.station <> b.station GROUP BY ALL),
s AS (SELECT station, count(*) AS n, avg(d) AS mean, stddev_pop(d) AS deviation, max(d) - min(d) AS width FROM d GROUP BY station),
t AS (
  SELECT k.station, k.year, avg(x.d) FILTER (x.year > k.year) - avg(x.d) FILTER (x.year <= k.year) AS shift,
         count(*) FILTER (x.year <= k.year) * pow(avg((x.d - mean) / deviation) FILTER (x.year <= k.year), 2)
         + count(*) FILTER (x.year > k.year) * pow(avg((x.d - mean) / deviation) FILTER (x.year > k.year), 2) AS t
  FROM d k JOIN d x USING (station) JOIN s USING (station)
  WHERE width > 1e-9 GROUP BY k.station, k.year HAVING count(*) FILTER (x.year > k.year) > 0
),
best AS (SELECT station, max(t) AS t_max FROM t GROUP BY station),
first_best AS (SELECT station, t_max, min(year) AS break_after FROM t JOIN best USING (station) WHERE t >= t_max * (1 - 1e-9) GROUP BY ALL)
SELECT station, coalesce(n, 0)::BIGINT AS years, t_max, break_after, shift
FROM (SELECT DISTINCT station FROM y) i LEFT JOIN s USING (station) LEFT JOIN first_best USING (station)
LEFT JOIN (SELECT station, year AS break_after, shift FROM t) h USING (station, break_after)
"""

QUERIES = {
}
