-- The dangling references and wrong keys across the Silver tables.
WITH links AS (
    SELECT 'vacancy_' || kind || 's' AS table_name, * FROM {named_links}
), keys (table_name, stored, expected) AS (
    SELECT 'vacancies', vacancy_uid, sha256(source || '||' || vacancy_id) FROM vacancies
    UNION ALL SELECT 'skills', skill_key, sha256(normalized_name) FROM skills
    UNION ALL SELECT 'specializations', specialization_key, sha256(normalized_name) FROM specializations
    UNION ALL SELECT 'locations', location_key, sha256(normalized_name) FROM locations
)
SELECT 'missing_company' AS check_name, 'vacancies' AS table_name, vacancy_uid AS row_key, company_key AS other_key
FROM vacancies ANTI JOIN companies USING (company_key)
WHERE company_key IS NOT NULL
UNION ALL
SELECT 'missing_vacancy', table_name, vacancy_uid, item_key
FROM links ANTI JOIN vacancies USING (vacancy_uid, source, vacancy_id)
UNION ALL
SELECT 'missing_name', table_name, vacancy_uid, item_key FROM links WHERE name IS NULL
UNION ALL
SELECT 'wrong_key', * FROM keys WHERE stored <> expected
