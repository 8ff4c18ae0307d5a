-- The daily rows of the example calls, newest first.
SELECT call_no,
       row_number() OVER (PARTITION BY call_no ORDER BY vacancy_date DESC, vacancies_count DESC, source)::INT AS row_no,
       mart.*
FROM (VALUES (1, 30, NULL), (2, 365, 'venko_board')) calls (call_no, look_back, of_source)
JOIN {gold_overview_daily} mart
  ON vacancy_date >= DATE '2026-03-01' - look_back
 AND (of_source IS NULL OR source = of_source)
