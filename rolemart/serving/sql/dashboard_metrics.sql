-- The headline figures of the example requests.
SELECT request_no,
       count(vacancy_uid) AS vacancies_count,
       count(DISTINCT company_key) AS companies_count,
       CASE WHEN count(vacancy_uid) > 0 THEN count(*) FILTER (remote) END AS remote_count,
       count(*) FILTER (remote) / nullif(count(vacancy_uid), 0) AS remote_share,
       count(salary_midpoint) AS salary_count,
       avg(salary_midpoint) AS salary_avg,
       quantile_disc(salary_midpoint, 0.5) AS salary_median,
       min(vacancy_date) AS first_seen_date,
       max(vacancy_date) AS last_seen_date
FROM (VALUES (1, 30, NULL), (2, 365, 'venko_board'), (3, 7, 'nowhere')) requests (request_no, look_back, of_source)
LEFT JOIN {posting_facts}
  ON company_key IS NOT NULL AND vacancy_date >= DATE '2026-03-01' - look_back
 AND (of_source IS NULL OR source = of_source)
GROUP BY request_no
