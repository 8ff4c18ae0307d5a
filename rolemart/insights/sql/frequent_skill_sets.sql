-- The sets of two to four skills that at least 0.2% of the postings, and at least five, ask for together.
WITH RECURSIVE listed AS (
    SELECT vacancy_uid, skill_key, normalized_name FROM {posting_skills} JOIN skills USING (skill_key)
), held AS (
    SELECT vacancy_uid, [skill_key] AS keys, [normalized_name] AS names FROM listed
    UNION ALL
    SELECT vacancy_uid, list_append(keys, skill_key), list_append(names, normalized_name)
    FROM held JOIN listed USING (vacancy_uid)
    WHERE len(keys) < 4 AND skill_key > keys[-1]
    QUALIFY count(*) OVER (PARTITION BY keys, skill_key) >= (SELECT greatest(5, count(*) / 500) FROM vacancies)
)
SELECT list_sort(names) AS skill_names,
       len(keys)::INT AS set_size,
       count(*) AS vacancies_count,
       count(*) / (SELECT count(*) FROM vacancies) AS support
FROM held
WHERE len(keys) > 1
GROUP BY keys, names
