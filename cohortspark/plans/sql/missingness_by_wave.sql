-- Share of assessment rows marked missing per assessment age and domain.
SELECT assessment_age_years, assessment_domain, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE assessment_status = 'missing')::BIGINT AS missing_n,
       (count(*) FILTER (WHERE assessment_status = 'missing'))::DOUBLE / count(*) AS missing_fraction
FROM education_assessments
GROUP BY assessment_age_years, assessment_domain
