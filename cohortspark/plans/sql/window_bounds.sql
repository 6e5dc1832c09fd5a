-- Three inclusive exposure windows per first-received child with valid, ordered anchor dates.
WITH first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY record_created_at) AS rn
        FROM children_births) WHERE rn = 1
), anchored AS (
    SELECT child_id,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS birth,
           CASE WHEN regexp_full_match(conception_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(conception_date, '%Y-%m-%d')::DATE END AS conception
    FROM first_copy
)
SELECT child_id, 'preconception' AS "window", conception - 365 AS window_start, conception - 1 AS window_end
FROM anchored WHERE birth IS NOT NULL AND conception IS NOT NULL AND conception <= birth
UNION ALL
SELECT child_id, 'pregnancy', conception, birth
FROM anchored WHERE birth IS NOT NULL AND conception IS NOT NULL AND conception <= birth
UNION ALL
SELECT child_id, 'postnatal_0_2', birth + 1, birth + 730
FROM anchored WHERE birth IS NOT NULL AND conception IS NOT NULL AND conception <= birth
