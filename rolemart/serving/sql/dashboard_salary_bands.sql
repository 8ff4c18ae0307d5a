-- The salary histograms of the example requests, from the lowest band up.
WITH bands AS (
    SELECT request_no, salary_bucket,
           coalesce(salary_currency, 'unknown') AS salary_currency,
           coalesce(salary_period, 'unknown') AS salary_period,
           sum(vacancies_count)::BIGINT AS vacancies_count,
           min(salary_min) AS salary_min,
           max(salary_max) AS salary_max,
           avg(salary_avg) AS salary_avg,
           avg(salary_median) AS salary_median
    FROM (VALUES (1, NULL), (2, 'venko_board')) requests (request_no, of_source)
    JOIN {gold_salary_distribution} ON of_source IS NULL OR source = of_source
    GROUP BY 1, 2, 3, 4
)
SELECT request_no,
       row_number() OVER (
           PARTITION BY request_no ORDER BY upper_edge NULLS LAST, vacancies_count DESC, salary_currency, salary_period
       )::INT AS row_no,
       bands.* EXCLUDE (request_no)
FROM bands JOIN {salary_bands} USING (salary_bucket)
