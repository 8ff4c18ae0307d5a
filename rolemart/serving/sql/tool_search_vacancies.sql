-- The newest postings that hold a text, for the example calls.
SELECT call_no,
       row_number() OVER (
           PARTITION BY call_no ORDER BY vacancy_date DESC, published_at DESC NULLS LAST, vacancy_uid
       )::INT AS row_no,
       vacancy_uid, source, title, company_name, url, vacancy_date, published_at, employment_type_text, remote,
       qualification, salary_from, salary_to, salary_midpoint, salary_currency, salary_period,
       skills, specializations, human_city_names, short_geo
FROM (VALUES
    (1, 'vexo', 10, NULL, NULL),
    (2, 'zyl++', 20, true, NULL),
    (3, 'kelvo\dock', 10, false, NULL),
    (4, 'tarn_db', 10, NULL, 'venko_board'),
    (5, 'senior%учёт', 5, NULL, NULL)
) calls (call_no, sought, list_size, remote_only, of_source)
JOIN {gold_vacancies_enriched}
  ON search_text LIKE '%' || sought || '%'
 AND (remote_only IS NULL OR remote = remote_only)
 AND (of_source IS NULL OR source = of_source)
QUALIFY row_no <= list_size
