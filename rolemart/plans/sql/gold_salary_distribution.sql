-- Postings that state a salary, by pay band and by the terms that make salaries comparable.
SELECT source, salary_currency, salary_period, qualification, employment, remote, salary_bucket,
       count(*) AS vacancies_count,
       min(salary_midpoint) AS salary_min,
       max(salary_midpoint) AS salary_max,
       avg(salary_midpoint) AS salary_avg,
       quantile_disc(salary_midpoint, 0.5) AS salary_median
FROM {posting_facts}
JOIN {salary_bands}
  ON (lower_edge IS NULL OR salary_midpoint >= lower_edge) AND (upper_edge IS NULL OR salary_midpoint < upper_edge)
GROUP BY ALL
