-- The ten most demanded skills of each specialization, and their lift over the whole market.
WITH fields AS (
    SELECT vacancy_uid, specialization_key, count(*) OVER (PARTITION BY specialization_key) AS field_total
    FROM vacancy_specializations SEMI JOIN vacancies USING (vacancy_uid)
), listed AS (
    SELECT *, count(*) OVER (PARTITION BY skill_key) / (SELECT count(*) FROM vacancies) AS market_share
    FROM {posting_skills}
)
SELECT specialization_key,
       row_number() OVER (PARTITION BY specialization_key ORDER BY count(*) DESC, skill_key)::INT AS row_no,
       specializations.name AS specialization_name, skill_key, skills.name AS skill_name,
       count(*) AS vacancies_count,
       count(*) / field_total AS skill_share,
       count(*) / field_total / market_share AS lift
FROM fields
JOIN listed USING (vacancy_uid)
LEFT JOIN specializations USING (specialization_key)
LEFT JOIN skills USING (skill_key)
GROUP BY specialization_key, specializations.name, field_total, skill_key, skills.name, market_share
QUALIFY row_no <= 10
