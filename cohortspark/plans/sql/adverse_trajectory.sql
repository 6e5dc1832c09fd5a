-- Adverse educational trajectory per child: age-12 literacy below -1 or a fall of more than 0.75 since age 8.
WITH cells AS (
    SELECT child_id, assessment_age_years AS age, assessment_domain AS domain, standardised_score AS score,
           row_number() OVER (PARTITION BY child_id, assessment_age_years, assessment_domain
                              ORDER BY assessment_id, standardised_score) AS rn
    FROM education_assessments
    WHERE assessment_status = 'observed' AND standardised_score IS NOT NULL
      AND assessment_age_years IN (8, 10, 12, 14) AND assessment_domain IN ('literacy', 'numeracy')
), firsts AS (
    SELECT child_id,
           max(CASE WHEN age = 8 AND domain = 'literacy' THEN score END) AS s8,
           max(CASE WHEN age = 12 AND domain = 'literacy' THEN score END) AS s12
    FROM cells WHERE rn = 1
    GROUP BY child_id
)
SELECT child_id, s8 AS age8_literacy_standardised_score, s12 AS age12_literacy_standardised_score,
       CASE WHEN s12 IS NULL THEN NULL
            WHEN s12 < -1.0 OR coalesce(s8 - s12 > 0.75, FALSE) THEN 1 ELSE 0 END::INTEGER
           AS adverse_educational_trajectory
FROM firsts
