-- Per child and window, the larger of the two parents' exposure flags.
WITH first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY record_created_at) AS rn
        FROM children_births) WHERE rn = 1
), anchored AS (
    SELECT child_id, family_id, mother_id, father_id,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS birth,
           CASE WHEN regexp_full_match(conception_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(conception_date, '%Y-%m-%d')::DATE END AS conception
    FROM first_copy
), windows AS (
    SELECT child_id, family_id, mother_id, father_id, w.*
    FROM anchored,
         (VALUES ('preconception'), ('pregnancy'), ('postnatal_0_2')) AS v(win),
         LATERAL (SELECT v.win AS "window",
                         CASE v.win WHEN 'preconception' THEN conception - 365
                                    WHEN 'pregnancy' THEN conception ELSE birth + 1 END AS window_start,
                         CASE v.win WHEN 'preconception' THEN conception - 1
                                    WHEN 'pregnancy' THEN birth ELSE birth + 730 END AS window_end) AS w
    WHERE birth IS NOT NULL AND conception IS NOT NULL AND conception <= birth
), links AS (
    SELECT child_id, family_id, 'mother' AS parent_role, mother_id AS parent_id, "window", window_start, window_end
    FROM windows
    UNION ALL
    SELECT child_id, family_id, 'father', father_id, "window", window_start, window_end FROM windows
), events AS (
    SELECT parent_id, try_strptime(event_date, '%Y-%m-%d')::DATE AS event_day
    FROM parental_mh_events
    WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL
), long AS (
SELECT l.child_id, l.family_id, l.parent_id, l.parent_role, l."window", l.window_start, l.window_end,
       count(e.event_day)::BIGINT AS event_count,
       CASE WHEN count(e.event_day) > 0 THEN 1 ELSE 0 END::INTEGER AS binary_exposure,
       min(e.event_day) AS first_event_date
FROM links l
LEFT JOIN events e
  ON e.parent_id = l.parent_id AND e.event_day BETWEEN l.window_start AND l.window_end
GROUP BY ALL
), wide AS (
SELECT f.child_id, f.family_id,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'preconception' THEN binary_exposure END) AS maternal_preconception_exposure,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'preconception' THEN event_count END) AS maternal_preconception_event_count,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'preconception' THEN first_event_date END) AS maternal_preconception_first_event_date,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'pregnancy' THEN binary_exposure END) AS maternal_pregnancy_exposure,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'pregnancy' THEN event_count END) AS maternal_pregnancy_event_count,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'pregnancy' THEN first_event_date END) AS maternal_pregnancy_first_event_date,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'postnatal_0_2' THEN binary_exposure END) AS maternal_postnatal_0_2_exposure,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'postnatal_0_2' THEN event_count END) AS maternal_postnatal_0_2_event_count,
       max(CASE WHEN parent_role = 'mother' AND "window" = 'postnatal_0_2' THEN first_event_date END) AS maternal_postnatal_0_2_first_event_date,
       max(CASE WHEN parent_role = 'father' AND "window" = 'preconception' THEN binary_exposure END) AS paternal_preconception_exposure,
       max(CASE WHEN parent_role = 'father' AND "window" = 'preconception' THEN event_count END) AS paternal_preconception_event_count,
       max(CASE WHEN parent_role = 'father' AND "window" = 'preconception' THEN first_event_date END) AS paternal_preconception_first_event_date,
       max(CASE WHEN parent_role = 'father' AND "window" = 'pregnancy' THEN binary_exposure END) AS paternal_pregnancy_window_exposure,
       max(CASE WHEN parent_role = 'father' AND "window" = 'pregnancy' THEN event_count END) AS paternal_pregnancy_window_event_count,
       max(CASE WHEN parent_role = 'father' AND "window" = 'pregnancy' THEN first_event_date END) AS paternal_pregnancy_window_first_event_date,
       max(CASE WHEN parent_role = 'father' AND "window" = 'postnatal_0_2' THEN binary_exposure END) AS paternal_postnatal_0_2_exposure,
       max(CASE WHEN parent_role = 'father' AND "window" = 'postnatal_0_2' THEN event_count END) AS paternal_postnatal_0_2_event_count,
       max(CASE WHEN parent_role = 'father' AND "window" = 'postnatal_0_2' THEN first_event_date END) AS paternal_postnatal_0_2_first_event_date
FROM first_copy f LEFT JOIN long l ON l.child_id = f.child_id
GROUP BY f.child_id, f.family_id
)
SELECT child_id,
       greatest(maternal_preconception_exposure, paternal_preconception_exposure) AS any_parent_preconception_exposure,
       greatest(maternal_pregnancy_exposure, paternal_pregnancy_window_exposure) AS any_parent_pregnancy_exposure,
       greatest(maternal_postnatal_0_2_exposure, paternal_postnatal_0_2_exposure) AS any_parent_postnatal_0_2_exposure
FROM wide
