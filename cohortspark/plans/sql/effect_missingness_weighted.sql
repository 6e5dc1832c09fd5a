-- Weighted least squares of age-12 literacy on maternal pregnancy exposure, errors clustered by family.
WITH first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY record_created_at) AS rn
        FROM children_births) WHERE rn = 1
), anchored AS (
    SELECT child_id, family_id, mother_id,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS birth,
           CASE WHEN regexp_full_match(conception_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(conception_date, '%Y-%m-%d')::DATE END AS conception
    FROM first_copy
), events AS (
    SELECT parent_id, try_strptime(event_date, '%Y-%m-%d')::DATE AS event_day
    FROM parental_mh_events WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), exposed AS (
    SELECT DISTINCT a.child_id FROM anchored a JOIN events e
      ON e.parent_id = a.mother_id AND e.event_day BETWEEN a.conception AND a.birth
), scores AS (
    SELECT child_id, standardised_score AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY assessment_id, standardised_score) AS rn
          FROM education_assessments
          WHERE assessment_status = 'observed' AND standardised_score IS NOT NULL
            AND assessment_age_years = 12 AND assessment_domain = 'literacy') WHERE rn = 1
), population AS (
    SELECT a.child_id, a.family_id, (x.child_id IS NOT NULL)::INTEGER AS x, s.y,
           f.socioeconomic_quintile AS quintile, f.area_context AS area
    FROM anchored a LEFT JOIN exposed x USING (child_id) LEFT JOIN scores s USING (child_id)
    LEFT JOIN families f ON f.family_id = a.family_id
    WHERE a.family_id IS NOT NULL AND a.conception <= a.birth
), weighed AS (
    SELECT *, count(*) OVER cell / count(y) OVER cell AS w FROM population WINDOW cell AS (PARTITION BY quintile, area, x)
), scored AS (
    SELECT * FROM weighed WHERE y IS NOT NULL
), means AS (
    SELECT sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my, sum(w) AS total, count(*) AS n,
           count(DISTINCT family_id) AS g FROM scored
), slope AS (
    SELECT any_value(mx) AS mx, any_value(my) AS my, sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) * (x - mx)) AS b,
           sum(w * (x - mx) * (x - mx)) AS sxx FROM scored, means
), families_of_scores AS (
    SELECT family_id, sum(w * (x - mx) * (y - my - b * (x - mx))) AS s FROM scored, slope GROUP BY family_id
), error AS (
    SELECT sqrt(any_value(g / (g - 1) * (n - 1) / (n - 2)) * sum(s * s)) / any_value(sxx) AS se
    FROM families_of_scores, slope, means
)
SELECT b AS estimate, se AS standard_error, b - 1.96 * se AS ci_low, b + 1.96 * se AS ci_high,
       n AS n_children, g AS n_families, total AS represented_children
FROM slope, error, means
