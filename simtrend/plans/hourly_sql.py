"""Reference SQL (DuckDB dialect) for the 3-hourly feed jobs and their streaming forms."""

from simtrend.plans.books_sql import BOOK_SIMILARITY_STANDARD, TERM_COUNTS
from simtrend.plans.stations_sql import MONTHLY_TMEAN, RECORDS

DISTINCT_MESSAGES = "SELECT DISTINCT obs_id, station, obs_time, received_at, temp_c, quality FROM hourly_obs"

LATEST = f"""
SELECT station, obs_time, obs_id, received_at, temp_c, quality, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY station, obs_time ORDER BY received_at DESC, obs_id DESC) AS rn,
         count(*) OVER (PARTITION BY station, obs_time)::BIGINT AS versions
  FROM ({DISTINCT_MESSAGES}) m WHERE station IS NOT NULL
) x WHERE rn = 1
"""

CURRENT = f"SELECT * FROM ({LATEST}) l WHERE temp_c IS NOT NULL AND quality <> '9'"

UTC = "timezone('UTC', obs_time)"

# Timestamps leave as naive UTC wall-clock values, as Spark shows them in a UTC session.
INGEST_HOURLY_FEED = f"""
SELECT station, timezone('UTC', obs_time) AS obs_time, obs_id, timezone('UTC', received_at) AS received_at,
       temp_c, quality, versions
FROM ({LATEST}) l
"""

HOURLY_WINDOW_STATS = f"""
WITH c AS ({CURRENT}),
w AS (
  SELECT 'hour' AS unit, station, date_trunc('hour', {UTC}) AS window_start, temp_c FROM c
  UNION ALL SELECT 'day', station, date_trunc('day', {UTC}), temp_c FROM c
  UNION ALL SELECT 'month', station, date_trunc('month', {UTC}), temp_c FROM c
)
SELECT unit, station, window_start, count(*)::BIGINT AS n, min(temp_c) AS min, avg(temp_c) AS mean,
       max(temp_c) AS max
FROM w GROUP BY unit, station, window_start
"""

DIURNAL_PROFILE = f"""
SELECT station, hour({UTC})::INT AS hour_of_day, count(*)::BIGINT AS n, avg(temp_c) AS mean,
       min(temp_c) AS min, max(temp_c) AS max
FROM ({CURRENT}) c GROUP BY station, hour({UTC})
"""

LATE_HOURLY_MESSAGES = f"""
SELECT obs_id, station, timezone('UTC', obs_time) AS obs_time, timezone('UTC', received_at) AS received_at,
       floor(epoch_us(received_at - obs_time) / 1000000)::BIGINT AS lateness_s
FROM ({DISTINCT_MESSAGES}) m
WHERE timezone('UTC', received_at) > date_trunc('day', {UTC}) + INTERVAL 3 DAY
"""

HOURLY_REVISION_LOG = f"""
SELECT station, timezone('UTC', obs_time) AS obs_time, versions, first_v.t AS first_temp, final_v.t AS final_temp,
       final_v.t - first_v.t AS change
FROM (
  SELECT station, obs_time, count(*)::BIGINT AS versions,
         min({{'r': received_at, 'o': obs_id, 't': temp_c}}) AS first_v,
         max({{'r': received_at, 'o': obs_id, 't': temp_c}}) AS final_v
  FROM ({DISTINCT_MESSAGES}) m WHERE station IS NOT NULL
  GROUP BY station, obs_time HAVING count(*) > 1
) x
"""

DAILY_VS_HOURLY_CHECK = f"""
WITH daily AS (
  SELECT station, obs_date, min(tmin)::DOUBLE AS daily_tmin, max(tmax)::DOUBLE AS daily_tmax
  FROM ({RECORDS}) r GROUP BY station, obs_date
), feed AS (
  SELECT station, {UTC}::DATE AS obs_date, min(temp_c) AS feed_min, max(temp_c) AS feed_max,
         count(*)::BIGINT AS feed_n
  FROM ({CURRENT}) c GROUP BY station, {UTC}::DATE
)
SELECT station, obs_date, daily_tmin, daily_tmax, feed_min, feed_max, feed_n
FROM daily JOIN feed USING (station, obs_date)
"""

STREAMING_DAILY_MEANS = f"""
WITH counted AS (
  SELECT * FROM ({DISTINCT_MESSAGES}) m
  WHERE station IS NOT NULL
    AND timezone('UTC', received_at) <= date_trunc('day', {UTC}) + INTERVAL 3 DAY
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station, obs_time ORDER BY received_at DESC, obs_id DESC) AS rn
    FROM counted
  ) x WHERE rn = 1 AND temp_c IS NOT NULL AND quality <> '9'
)
SELECT station, {UTC}::DATE AS obs_day, count(*)::BIGINT AS n, avg(temp_c) AS mean
FROM latest GROUP BY station, {UTC}::DATE
"""

STREAMING_STATION_MONTH_MEANS = MONTHLY_TMEAN

STREAMING_PAIR_SCORES = f"""
SELECT s.*, timezone('UTC', r.requested_at) AS requested_at
FROM ({BOOK_SIMILARITY_STANDARD}) s JOIN compare_requests r USING (request_id)
"""

UPSERT_BOOK_TERM_COUNTS = TERM_COUNTS

HOURLY_QUALITY_SUMMARY = f"""
WITH m AS ({DISTINCT_MESSAGES}),
r AS (SELECT station, count(*)::BIGINT AS rows FROM hourly_obs GROUP BY station),
q AS (SELECT station, count(*)::BIGINT AS messages,
             count(*) FILTER (WHERE quality = '0')::BIGINT AS good,
             count(*) FILTER (WHERE quality = '1')::BIGINT AS suspect,
             count(*) FILTER (WHERE quality = '9')::BIGINT AS missing,
             count(*) FILTER (WHERE temp_c IS NULL)::BIGINT AS no_temp
      FROM m GROUP BY station),
v AS (SELECT station, count(*)::BIGINT AS observations, count(*) FILTER (WHERE n > 1)::BIGINT AS revised
      FROM (SELECT station, obs_time, count(*) AS n FROM m GROUP BY station, obs_time) x GROUP BY station)
SELECT r.station, r.rows, q.messages, q.good, q.suspect, q.missing, q.no_temp,
       coalesce(v.observations, 0) AS observations, coalesce(v.revised, 0) AS revised
FROM r JOIN q ON r.station IS NOT DISTINCT FROM q.station
LEFT JOIN v ON r.station IS NOT DISTINCT FROM v.station
"""

QUERIES = {
    "hourly_quality_summary": HOURLY_QUALITY_SUMMARY,
    "hourly_window_stats": HOURLY_WINDOW_STATS,
    "diurnal_profile": DIURNAL_PROFILE,
    "late_hourly_messages": LATE_HOURLY_MESSAGES,
    "hourly_revision_log": HOURLY_REVISION_LOG,
    "daily_vs_hourly_check": DAILY_VS_HOURLY_CHECK,
}

STREAMING_QUERIES = {
    "ingest_hourly_feed": INGEST_HOURLY_FEED,
    "streaming_daily_means": STREAMING_DAILY_MEANS,
    "streaming_station_month_means": STREAMING_STATION_MONTH_MEANS,
    "streaming_pair_scores": STREAMING_PAIR_SCORES,
    "upsert_book_term_counts": UPSERT_BOOK_TERM_COUNTS,
}
