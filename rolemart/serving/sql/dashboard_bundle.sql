-- The rows and postings in each panel of the example requests, counted straight from the postings.
WITH requests (request_no, look_back, of_source, list_size) AS (
    VALUES (1, 30, NULL, 10), (2, 365, 'venko_board', 30)
), postings AS (
    SELECT *, vacancy_date >= DATE '2026-03-01' - look_back AS recent
    FROM requests JOIN {posting_facts} ON of_source IS NULL OR source = of_source
), named AS (
    SELECT request_no, list_size, kind || 's' AS panel, name
    FROM postings JOIN {named_links} USING (vacancy_uid, source, vacancy_id)
    UNION ALL
    SELECT request_no, list_size, 'companies', name FROM postings JOIN companies USING (company_key)
), shown (request_no, panel, postings) AS (
    SELECT request_no,
           unnest(['overview', 'skills', 'specializations', 'locations', 'companies', 'salaries', 'vacancies']), NULL
    FROM requests
    UNION ALL
    SELECT request_no, 'metrics', count(company_key) FILTER (recent)
    FROM requests LEFT JOIN postings USING (request_no) GROUP BY request_no
    UNION ALL
    SELECT request_no, 'overview', count(*) FROM postings WHERE recent GROUP BY request_no, vacancy_date, source
    UNION ALL
    SELECT request_no, panel, count(*) FROM named WHERE name IS NOT NULL GROUP BY request_no, list_size, panel, name
    QUALIFY row_number() OVER (PARTITION BY request_no, panel ORDER BY count(*) DESC) <= list_size
    UNION ALL
    SELECT request_no, 'salaries', sum(vacancies_count)
    FROM requests JOIN {gold_salary_distribution} ON of_source IS NULL OR source = of_source
    GROUP BY request_no, salary_bucket, coalesce(salary_currency, 'unknown'), coalesce(salary_period, 'unknown')
    UNION ALL
    SELECT request_no, 'vacancies', 1 FROM postings WHERE recent AND company_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_no) <= 20
)
SELECT request_no, panel, count(postings) AS row_count, coalesce(sum(postings), 0)::BIGINT AS vacancies_total
FROM shown
GROUP BY request_no, panel
