-- The points of the three trend charts over 90 days.
WITH shown AS (SELECT * FROM {gold_overview_daily} WHERE vacancy_date >= DATE '2026-03-01' - 90)
SELECT 'vacancies' AS chart, vacancy_date, source, vacancies_count FROM shown
UNION ALL BY NAME
SELECT 'remote' AS chart, vacancy_date, source, remote_share * 100 AS remote_pct FROM shown
UNION ALL BY NAME
SELECT 'salary' AS chart, vacancy_date, source, salary_median FROM shown WHERE salary_median IS NOT NULL
