-- The largest salary groups, for the example calls.
SELECT call_no,
       row_number() OVER (
           PARTITION BY call_no
           ORDER BY vacancies_count DESC,
                    source, salary_currency, salary_period, qualification, employment, remote, salary_bucket
       )::INT AS row_no,
       mart.*
FROM (VALUES
    (1, 20, NULL, NULL, NULL, NULL),
    (2, 5, NULL, 'RUR', 'MONTH', true),
    (3, 20, 'orla_jobs', 'USD', NULL, false)
) calls (call_no, list_size, of_source, of_currency, of_period, remote_only)
JOIN {gold_salary_distribution} mart
  ON (of_source IS NULL OR source = of_source)
 AND (of_currency IS NULL OR salary_currency = of_currency)
 AND (of_period IS NULL OR salary_period = of_period)
 AND (remote_only IS NULL OR remote = remote_only)
QUALIFY row_no <= list_size
