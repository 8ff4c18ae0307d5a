-- The daily rows of the example requests, oldest first.
SELECT request_no,
       row_number() OVER (PARTITION BY request_no ORDER BY vacancy_date, source)::INT AS row_no,
       mart.* EXCLUDE (salary_min, salary_max)
FROM (VALUES (1, 30, NULL), (2, 1, 'orla_jobs')) requests (request_no, look_back, of_source)
JOIN {gold_overview_daily} mart
  ON vacancy_date >= DATE '2026-03-01' - look_back
 AND (of_source IS NULL OR source = of_source)
