-- Each first-received child's mother and father keys as one row per parent role.
WITH first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY record_created_at) AS rn
        FROM children_births) WHERE rn = 1
)
SELECT child_id, family_id, 'mother' AS parent_role, mother_id AS parent_id FROM first_copy
UNION ALL
SELECT child_id, family_id, 'father', father_id FROM first_copy
