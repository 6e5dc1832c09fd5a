-- Families with a missing or invalid region code (FAM001) or socioeconomic quintile (FAM002).
SELECT 'FAM001' AS rule_id, family_id AS record_id, family_id, NULL::VARCHAR AS child_id, NULL::VARCHAR AS parent_id,
       'region_code' AS field_name, coalesce(region_code, '<missing>') AS observed_value
FROM families
WHERE region_code IS NULL OR region_code NOT IN ('REGION_A', 'REGION_B', 'REGION_C')
UNION ALL
SELECT 'FAM002', family_id, family_id, NULL, NULL, 'socioeconomic_quintile',
       coalesce(CAST(socioeconomic_quintile AS VARCHAR), '<missing>')
FROM families
WHERE socioeconomic_quintile IS NULL OR socioeconomic_quintile NOT BETWEEN 1 AND 5
