-- Each company key with the least key that a chain of equal names, urls or sites leads to, and that group's totals.
WITH RECURSIVE marks AS (
    SELECT company_key, field, lower(trim(regexp_replace(spelling, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')) AS mark
    FROM (UNPIVOT companies ON name, url, site INTO NAME field VALUE spelling)
), links AS (
    SELECT DISTINCT a.company_key AS reached, b.company_key AS next_key
    FROM marks a JOIN marks b USING (field, mark)
    WHERE mark <> ''
), paths AS (
    SELECT company_key, company_key AS reached FROM companies
    UNION
    SELECT company_key, next_key FROM paths JOIN links USING (reached)
)
SELECT company_key, group_key,
       count(*) OVER employer AS keys_count,
       count(DISTINCT source) OVER employer AS sources_count,
       coalesce(sum(postings) OVER employer, 0)::BIGINT AS vacancies_count
FROM (SELECT company_key, min(reached) AS group_key FROM paths GROUP BY 1)
JOIN companies USING (company_key)
LEFT JOIN (SELECT company_key, count(*) AS postings FROM vacancies GROUP BY 1) USING (company_key)
WINDOW employer AS (PARTITION BY group_key)
