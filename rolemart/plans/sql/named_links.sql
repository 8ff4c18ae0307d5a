-- The three link tables as one, each link with its name if the dimension has it.
SELECT 'skill' AS kind, vacancy_uid, source, vacancy_id, skill_key AS item_key, skill_position AS place,
       name, normalized_name
FROM vacancy_skills LEFT JOIN skills USING (skill_key)
UNION ALL
SELECT 'specialization', vacancy_uid, source, vacancy_id, specialization_key, specialization_position,
       name, normalized_name
FROM vacancy_specializations LEFT JOIN specializations USING (specialization_key)
UNION ALL
SELECT 'location', vacancy_uid, source, vacancy_id, location_key, location_position, name, normalized_name
FROM vacancy_locations LEFT JOIN locations USING (location_key)
