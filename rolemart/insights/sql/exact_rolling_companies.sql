-- The true counts that the rolling estimate approximates.
SELECT as_of, specialization_key, count(*) AS vacancies_count, count(DISTINCT company_key) AS companies_count
FROM (SELECT vacancy_uid, company_key, vacancy_date + unnest(range(31))::INT AS as_of FROM {posting_facts})
JOIN vacancy_specializations USING (vacancy_uid)
WHERE as_of BETWEEN DATE '2025-09-01' AND DATE '2026-03-01'
GROUP BY 1, 2
