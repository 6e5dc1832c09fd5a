-- Each parent's validly dated events numbered by date, then event id.
SELECT parent_id,
       row_number() OVER (PARTITION BY parent_id ORDER BY event_day, event_id)::INTEGER AS episode_sequence,
       event_id, event_day AS event_date
FROM (
    SELECT parent_id, event_id, try_strptime(event_date, '%Y-%m-%d')::DATE AS event_day
    FROM parental_mh_events
    WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL)
