-- For each skill, the five with the highest Jaccard index over postings.
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY skill_key) AS postings
    FROM {posting_skills} LEFT JOIN skills USING (skill_key)
), pairs AS (
    SELECT a.skill_key, a.name AS skill_name, b.skill_key AS related_key, b.name AS related_name,
           count(*) AS together_count,
           count(*) / (a.postings + b.postings - count(*)) AS jaccard
    FROM listed a JOIN listed b ON a.vacancy_uid = b.vacancy_uid AND a.skill_key <> b.skill_key
    GROUP BY a.skill_key, a.name, a.postings, b.skill_key, b.name, b.postings
    HAVING count(*) >= 2
)
SELECT skill_key,
       row_number() OVER (
           PARTITION BY skill_key ORDER BY jaccard DESC, together_count DESC, related_key
       )::INT AS row_no,
       * EXCLUDE (skill_key)
FROM pairs
QUALIFY row_no <= 5
