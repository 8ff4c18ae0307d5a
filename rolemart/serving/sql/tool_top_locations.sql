-- The locations with the most postings, per source, for the example calls.
SELECT call_no,
       row_number() OVER (
           PARTITION BY call_no ORDER BY vacancies_count DESC, demand_share DESC, source, location_key
       )::INT AS row_no,
       mart.* EXCLUDE (location_key, normalized_name, source_vacancies_count)
FROM (VALUES (1, 15, NULL), (2, 10, 'venko_board')) calls (call_no, list_size, of_source)
JOIN {gold_location_demand} mart ON of_source IS NULL OR source = of_source
QUALIFY row_no <= list_size
