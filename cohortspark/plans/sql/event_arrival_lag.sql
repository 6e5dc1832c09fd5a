-- Per event year: events, events stored more than a year late, median and maximum lag in days.
WITH ev AS (
    SELECT try_strptime(event_date, '%Y-%m-%d')::DATE AS event_day,
           floor(epoch_us(record_created_at) / 86400000000.0)::INTEGER AS stored_day
    FROM parental_mh_events
    WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL
), lagged AS (
    SELECT year(event_day)::INTEGER AS event_year,
           stored_day - (event_day - DATE '1970-01-01') AS lag_days
    FROM ev
)
SELECT event_year, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE lag_days > 365)::BIGINT AS n_late,
       median(lag_days)::DOUBLE AS median_lag_days,
       max(lag_days)::INTEGER AS max_lag_days
FROM lagged
GROUP BY event_year
