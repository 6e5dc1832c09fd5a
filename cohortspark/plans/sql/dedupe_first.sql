-- The earliest received copy of each child, all columns unchanged.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY record_created_at) AS rn
    FROM children_births) WHERE rn = 1
