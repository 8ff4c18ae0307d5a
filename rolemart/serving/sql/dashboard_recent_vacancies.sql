-- The twenty newest postings of the example requests, in display form.
SELECT request_no,
       row_number() OVER (
           PARTITION BY request_no ORDER BY vacancy_date DESC, published_at DESC NULLS LAST, vacancy_uid
       )::INT AS row_no,
       vacancy_date, source, title, company_name, remote, salary_from, salary_to, salary_currency, salary_period,
       coalesce(array_to_string(skills, ', '), '') AS skills,
       coalesce(array_to_string(specializations, ', '), '') AS specializations,
       coalesce(human_city_names, short_geo, '') AS location,
       url
FROM (VALUES (1, 30, NULL), (2, 7, 'kuzo_careers')) requests (request_no, look_back, of_source)
JOIN {gold_vacancies_enriched} ON vacancy_date >= DATE '2026-03-01' - look_back
 AND (of_source IS NULL OR source = of_source)
QUALIFY row_no <= 20
