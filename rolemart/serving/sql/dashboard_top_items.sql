-- The top skills, specializations and locations of the example requests, with sources combined by name.
SELECT request_no, kind,
       row_number() OVER (PARTITION BY request_no, kind ORDER BY sum(vacancies_count) DESC, name)::INT AS row_no,
       name,
       sum(vacancies_count)::BIGINT AS vacancies_count,
       sum(companies_count)::BIGINT AS companies_count,
       sum(remote_count) / sum(vacancies_count) AS remote_share,
       sum(salary_count)::BIGINT AS salary_count,
       avg(salary_avg) AS salary_avg,
       max(last_seen_date) AS last_seen_date
FROM (VALUES (1, 10, NULL), (2, 30, 'tamsi_remote')) requests (request_no, list_size, of_source)
JOIN {item_demand} ON name IS NOT NULL AND (of_source IS NULL OR source = of_source)
GROUP BY request_no, list_size, kind, name
QUALIFY row_no <= list_size
