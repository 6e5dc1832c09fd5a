-- Assessment rows that were sat and scored, repeats kept.
SELECT * FROM education_assessments
WHERE assessment_status = 'observed' AND standardised_score IS NOT NULL
