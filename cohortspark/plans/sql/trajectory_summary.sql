-- Mean observed score with a normal 95% interval by assessment age and domain.
SELECT assessment_age_years, assessment_domain, count(*)::BIGINT AS n,
       avg(standardised_score) AS mean_score,
       CASE WHEN count(*) > 1 THEN avg(standardised_score) - 1.96 * stddev_samp(standardised_score) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(standardised_score) + 1.96 * stddev_samp(standardised_score) / sqrt(count(*)) END AS ci_high
FROM education_assessments
WHERE assessment_status = 'observed' AND standardised_score IS NOT NULL
GROUP BY assessment_age_years, assessment_domain
