-- The top employers of the example requests, with keys and sources combined by name.
SELECT request_no,
       row_number() OVER (PARTITION BY request_no ORDER BY sum(vacancies_count) DESC, company_name)::INT AS row_no,
       company_name,
       min(company_url) AS company_url,
       sum(vacancies_count)::BIGINT AS vacancies_count,
       sum(remote_count)::BIGINT AS remote_count,
       sum(remote_count) / sum(vacancies_count) AS remote_share,
       sum(salary_count)::BIGINT AS salary_count,
       avg(salary_avg) AS salary_avg,
       max(last_seen_date) AS last_seen_date
FROM (VALUES (1, 10, NULL), (2, 30, 'orla_jobs')) requests (request_no, list_size, of_source)
JOIN {gold_company_demand} ON company_name IS NOT NULL AND (of_source IS NULL OR source = of_source)
GROUP BY request_no, list_size, company_name
QUALIFY row_no <= list_size
