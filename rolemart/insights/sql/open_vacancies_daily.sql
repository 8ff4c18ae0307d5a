-- The open postings and hiring companies of each source on each day of a year.
WITH calendar AS (
    SELECT source, DATE '2025-03-01' + unnest(range(366))::INT AS open_date FROM (SELECT DISTINCT source FROM vacancies)
)
SELECT open_date, calendar.source,
       count(vacancy_uid) AS open_count,
       count(*) FILTER (vacancy_date = open_date) AS opened_count,
       count(*) FILTER (valid_through = open_date) AS closing_count,
       count(DISTINCT company_key) AS companies_count
FROM calendar
LEFT JOIN {posting_facts} p
  ON p.source = calendar.source AND open_date BETWEEN vacancy_date AND coalesce(valid_through, DATE '9999-12-31')
GROUP BY 1, 2
