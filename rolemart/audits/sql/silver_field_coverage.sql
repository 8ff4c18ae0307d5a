-- The share of postings that fill each field, per source and month.
WITH filled AS (
    SELECT source,
           date_trunc('month', vacancy_date)::DATE AS month_start,
           count(*) AS vacancies_count,
           count(COLUMNS([
               'title', 'company_key', 'date_posted', 'published_at', 'valid_through', 'remote', 'qualification',
               'description_text'
           ])),
           count(salary_midpoint) AS salary,
           count(*) FILTER (vacancy_uid IN (SELECT vacancy_uid FROM vacancy_skills)) AS skills,
           count(*) FILTER (vacancy_uid IN (SELECT vacancy_uid FROM vacancy_specializations)) AS specializations,
           count(*) FILTER (vacancy_uid IN (SELECT vacancy_uid FROM vacancy_locations)) AS locations
    FROM {posting_facts}
    GROUP BY 1, 2
)
SELECT source, month_start, field_name, vacancies_count, filled_count, filled_count / vacancies_count AS filled_share
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (source, month_start, vacancies_count)) INTO NAME field_name VALUE filled_count
)
