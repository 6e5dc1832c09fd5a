-- Change in literacy score from age 8 to age 12 per child with an observed declared score.
WITH cells AS (
    SELECT child_id, assessment_age_years AS age, assessment_domain AS domain, standardised_score AS score,
           row_number() OVER (PARTITION BY child_id, assessment_age_years, assessment_domain
                              ORDER BY assessment_id, standardised_score) AS rn
    FROM education_assessments
    WHERE assessment_status = 'observed' AND standardised_score IS NOT NULL
      AND assessment_age_years IN (8, 10, 12, 14) AND assessment_domain IN ('literacy', 'numeracy')
)
SELECT child_id,
       max(CASE WHEN age = 12 AND domain = 'literacy' THEN score END)
         - max(CASE WHEN age = 8 AND domain = 'literacy' THEN score END) AS age8_to_age12_literacy_change
FROM cells WHERE rn = 1
GROUP BY child_id
