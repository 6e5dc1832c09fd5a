-- Exposure rows that differ between the records stored before 2005 and all records, latest versions only.
WITH deliveries AS (
    SELECT unnest([1, 2]) AS d
), children AS (
    SELECT * FROM (
        SELECT d, c.*, row_number() OVER (PARTITION BY d, child_id ORDER BY record_created_at DESC) AS rn
        FROM deliveries, children_births c WHERE d = 2 OR record_created_at < TIMESTAMPTZ '2005-01-01 00:00:00+00') WHERE rn = 1
), anchored AS (
    SELECT d, child_id, family_id, mother_id, father_id,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS birth,
           CASE WHEN regexp_full_match(conception_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(conception_date, '%Y-%m-%d')::DATE END AS conception
    FROM children
), windows AS (
    SELECT d, child_id, family_id, mother_id, father_id, unnest([
               {'win': 'preconception', 'a': conception - 365, 'b': conception - 1},
               {'win': 'pregnancy', 'a': conception, 'b': birth},
               {'win': 'postnatal_0_2', 'a': birth + 1, 'b': birth + 730}]) AS w
    FROM anchored WHERE conception <= birth
), links AS (
    SELECT d, child_id, family_id, 'mother' AS parent_role, mother_id AS parent_id, w FROM windows
    UNION ALL
    SELECT d, child_id, family_id, 'father', father_id, w FROM windows
), events AS (
    SELECT d, parent_id, try_strptime(event_date, '%Y-%m-%d')::DATE AS event_day FROM (
        SELECT d, e.*, row_number() OVER (PARTITION BY d, event_id ORDER BY record_created_at DESC) AS rn
        FROM deliveries, parental_mh_events e WHERE d = 2 OR record_created_at < TIMESTAMPTZ '2005-01-01 00:00:00+00')
    WHERE rn = 1 AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), long AS (
    SELECT l.d, l.child_id, l.parent_role, l.w.win AS win, l.family_id, l.parent_id, l.w.a AS a, l.w.b AS b,
           count(e.event_day) AS n, min(e.event_day) AS first_day
    FROM links l LEFT JOIN events e ON e.d = l.d AND e.parent_id = l.parent_id AND e.event_day BETWEEN l.w.a AND l.w.b
    GROUP BY ALL
), earlier AS (SELECT * FROM long WHERE d = 1), later AS (SELECT * FROM long WHERE d = 2)
SELECT coalesce(o.child_id, n.child_id) AS child_id, coalesce(o.parent_role, n.parent_role) AS parent_role,
       coalesce(o.win, n.win) AS "window",
       CASE WHEN o.d IS NULL THEN 'added' WHEN n.d IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.n AS old_event_count, n.n AS new_event_count
FROM earlier o FULL JOIN later n
  ON o.child_id = n.child_id AND o.parent_role = n.parent_role AND o.win = n.win
WHERE o.d IS NULL OR n.d IS NULL
   OR (o.family_id, o.parent_id, o.a, o.b, o.n, o.first_day) IS DISTINCT FROM (n.family_id, n.parent_id, n.a, n.b, n.n, n.first_day)
