-- The companies with the most postings, for the example calls.
SELECT call_no,
       row_number() OVER (
           PARTITION BY call_no ORDER BY vacancies_count DESC, source, company_key NULLS LAST
       )::INT AS row_no,
       source, company_name, company_url, company_site, vacancies_count, remote_count, remote_share,
       salary_count, salary_avg, salary_median, skills_count, specializations_count, locations_count,
       first_seen_date, last_seen_date
FROM (VALUES (1, 10, NULL), (2, 20, 'venko_board')) calls (call_no, list_size, of_source)
JOIN {gold_company_demand} ON of_source IS NULL OR source = of_source
QUALIFY row_no <= list_size
