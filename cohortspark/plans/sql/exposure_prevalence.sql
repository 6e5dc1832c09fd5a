-- Share of children exposed and total events by parent role and window.
WITH first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY record_created_at) AS rn
        FROM children_births) WHERE rn = 1
), anchored AS (
    SELECT child_id, mother_id, father_id,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS birth,
           CASE WHEN regexp_full_match(conception_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(conception_date, '%Y-%m-%d')::DATE END AS conception
    FROM first_copy
), windows AS (
    SELECT child_id, mother_id, father_id, v.win AS "window",
           CASE v.win WHEN 'preconception' THEN conception - 365
                      WHEN 'pregnancy' THEN conception ELSE birth + 1 END AS window_start,
           CASE v.win WHEN 'preconception' THEN conception - 1
                      WHEN 'pregnancy' THEN birth ELSE birth + 730 END AS window_end
    FROM anchored, (VALUES ('preconception'), ('pregnancy'), ('postnatal_0_2')) AS v(win)
    WHERE birth IS NOT NULL AND conception IS NOT NULL AND conception <= birth
), links AS (
    SELECT child_id, 'mother' AS parent_role, mother_id AS parent_id, "window", window_start, window_end FROM windows
    UNION ALL
    SELECT child_id, 'father', father_id, "window", window_start, window_end FROM windows
), events AS (
    SELECT parent_id, try_strptime(event_date, '%Y-%m-%d')::DATE AS event_day
    FROM parental_mh_events
    WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL
), counted AS (
    SELECT l.child_id, l.parent_role, l."window", count(e.event_day) AS event_count
    FROM links l
    LEFT JOIN events e
      ON e.parent_id = l.parent_id AND e.event_day BETWEEN l.window_start AND l.window_end
    GROUP BY l.child_id, l.parent_role, l."window"
)
SELECT parent_role, "window", count(*)::BIGINT AS n_children,
       count(*) FILTER (WHERE event_count > 0)::BIGINT AS exposed_children,
       (count(*) FILTER (WHERE event_count > 0))::DOUBLE / count(*) AS prevalence,
       sum(event_count)::BIGINT AS total_events
FROM counted
GROUP BY parent_role, "window"
