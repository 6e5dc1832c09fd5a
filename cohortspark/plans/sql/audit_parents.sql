-- Parents with an invalid role (PAR001), and every copy of a repeated valid role within a family (PAR002).
SELECT 'PAR001' AS rule_id, parent_id AS record_id, family_id, NULL::VARCHAR AS child_id, parent_id,
       'parent_role' AS field_name, coalesce(parent_role, '<missing>') AS observed_value
FROM parents
WHERE parent_role IS NULL OR parent_role NOT IN ('mother', 'father')
UNION ALL
SELECT 'PAR002', parent_id, family_id, NULL, parent_id, 'parent_role', parent_role
FROM (SELECT *, count(*) OVER (PARTITION BY family_id, parent_role) AS n
      FROM parents WHERE parent_role IN ('mother', 'father'))
WHERE n > 1
