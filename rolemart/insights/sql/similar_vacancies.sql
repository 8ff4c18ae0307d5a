-- For each posting of the last week, the five of other companies with the most similar skills, from all pairs.
WITH listed AS (
    SELECT vacancy_uid, company_key, vacancy_date, skill_key, count(*) OVER (PARTITION BY vacancy_uid) AS size
    FROM {posting_facts} JOIN vacancy_skills USING (vacancy_uid)
), pairs AS (
    SELECT a.vacancy_uid, b.vacancy_uid AS similar_uid,
           count(*)::INT AS shared_count,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM listed a JOIN listed b USING (skill_key)
    WHERE a.vacancy_date >= DATE '2026-02-22'
      AND a.vacancy_uid <> b.vacancy_uid
      AND (a.company_key = b.company_key) IS NOT TRUE
    GROUP BY a.vacancy_uid, a.size, b.vacancy_uid, b.size
)
SELECT vacancy_uid,
       row_number() OVER (
           PARTITION BY vacancy_uid ORDER BY jaccard DESC, shared_count DESC, similar_uid
       )::INT AS row_no,
       similar_uid, shared_count, jaccard
FROM pairs
WHERE shared_count >= 3 AND jaccard >= 0.25
QUALIFY row_no <= 5
