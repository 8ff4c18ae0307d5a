-- The market per source and skill, specialization or location.
SELECT kind, source, item_key, name, normalized_name,
       count(*) AS vacancies_count,
       source_vacancies_count,
       count(*) / source_vacancies_count AS demand_share,
       count(DISTINCT company_key) AS companies_count,
       count(*) FILTER (remote) AS remote_count,
       count(*) FILTER (remote) / count(*) AS remote_share,
       count(salary_midpoint) AS salary_count,
       avg(salary_midpoint) AS salary_avg,
       quantile_disc(salary_midpoint, 0.5) AS salary_median,
       min(vacancy_date) AS first_seen_date,
       max(vacancy_date) AS last_seen_date
FROM (SELECT *, count(*) OVER (PARTITION BY source) AS source_vacancies_count FROM {posting_facts})
JOIN {named_links} USING (vacancy_uid, source, vacancy_id)
GROUP BY kind, source, item_key, name, normalized_name, source_vacancies_count
