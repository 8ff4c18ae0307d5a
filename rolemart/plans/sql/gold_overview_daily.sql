-- The market per posting date and source.
SELECT vacancy_date, source,
       count(*) AS vacancies_count,
       count(DISTINCT company_key) AS companies_count,
       count(*) FILTER (remote) AS remote_count,
       count(*) FILTER (remote) / count(*) AS remote_share,
       count(salary_midpoint) AS salary_count,
       avg(salary_midpoint) AS salary_avg,
       quantile_disc(salary_midpoint, 0.5) AS salary_median,
       min(salary_midpoint) AS salary_min,
       max(salary_midpoint) AS salary_max
FROM {posting_facts}
GROUP BY vacancy_date, source
