-- The specializations with the most postings, per source, for the example calls.
SELECT call_no,
       row_number() OVER (
           PARTITION BY call_no ORDER BY vacancies_count DESC, demand_share DESC, source, specialization_key
       )::INT AS row_no,
       mart.* EXCLUDE (specialization_key, normalized_name, source_vacancies_count)
FROM (VALUES (1, 20, NULL), (2, 10, 'tamsi_remote')) calls (call_no, list_size, of_source)
JOIN {gold_specialization_demand} mart ON of_source IS NULL OR source = of_source
QUALIFY row_no <= list_size
