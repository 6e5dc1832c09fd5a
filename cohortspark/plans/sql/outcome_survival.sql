-- Product-limit survival of children free of a self-harm related presentation, by maternal pregnancy exposure.
WITH first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY record_created_at) AS rn
        FROM children_births) WHERE rn = 1
), anchored AS (
    SELECT child_id, mother_id,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS birth,
           CASE WHEN regexp_full_match(conception_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(conception_date, '%Y-%m-%d')::DATE END AS conception
    FROM first_copy
), events AS (
    SELECT parent_id, try_strptime(event_date, '%Y-%m-%d')::DATE AS event_day
    FROM parental_mh_events WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), exposed AS (
    SELECT DISTINCT a.child_id FROM anchored a JOIN events e
      ON e.parent_id = a.mother_id AND e.event_day BETWEEN a.conception AND a.birth
), ends AS (
    SELECT child_id, CASE WHEN regexp_full_match(follow_up_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(follow_up_end_date, '%Y-%m-%d')::DATE END AS end_day
    FROM (SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY record_created_at DESC, follow_up_id DESC) AS rn
          FROM child_follow_up) WHERE rn = 1
), followed AS (
    SELECT a.child_id, a.birth, f.end_day,
           CASE WHEN a.conception IS NULL OR a.conception > a.birth THEN NULL
                WHEN x.child_id IS NULL THEN 0 ELSE 1 END::INTEGER AS exposure
    FROM anchored a JOIN ends f USING (child_id) LEFT JOIN exposed x USING (child_id)
    WHERE f.end_day >= a.birth
), presentations AS (
    SELECT child_id, try_strptime(event_date, '%Y-%m-%d')::DATE AS event_day
    FROM offspring_outcomes
    WHERE outcome_type = 'self_harm_related_hospital_presentation' AND event_observed
      AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), times AS (
    SELECT f.child_id, f.exposure, min(p.event_day) IS NOT NULL AS event,
           coalesce(min(p.event_day), f.end_day) - f.birth AS age_days
    FROM followed f LEFT JOIN presentations p
      ON p.child_id = f.child_id AND p.event_day BETWEEN f.birth AND f.end_day
    GROUP BY f.child_id, f.exposure, f.birth, f.end_day
), days AS (
    SELECT exposure, age_days, count(*) AS n, count(*) FILTER (WHERE event) AS n_events FROM times GROUP BY ALL
), at_risk AS (
    SELECT *, sum(n) OVER (PARTITION BY exposure ORDER BY age_days DESC) AS n_at_risk FROM days
)
SELECT exposure AS maternal_pregnancy_exposure, age_days::BIGINT AS age_days, n_at_risk::BIGINT AS n_at_risk,
       n_events::BIGINT AS n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY exposure ORDER BY age_days) AS survival
FROM at_risk WHERE n_events > 0
