-- The market per company, with the breadth of what it asks for.
WITH figures AS (
    SELECT source, company_key,
           count(*) AS vacancies_count,
           count(*) FILTER (remote) AS remote_count,
           count(*) FILTER (remote) / count(*) AS remote_share,
           count(salary_midpoint) AS salary_count,
           avg(salary_midpoint) AS salary_avg,
           quantile_disc(salary_midpoint, 0.5) AS salary_median,
           min(vacancy_date) AS first_seen_date,
           max(vacancy_date) AS last_seen_date
    FROM {posting_facts}
    GROUP BY source, company_key
), breadth AS (
    SELECT source, company_key,
           count(DISTINCT item_key) FILTER (kind = 'skill') AS skills,
           count(DISTINCT item_key) FILTER (kind = 'specialization') AS specializations,
           count(DISTINCT item_key) FILTER (kind = 'location') AS locations
    FROM vacancies JOIN {named_links} USING (vacancy_uid, source, vacancy_id)
    GROUP BY source, company_key
)
SELECT f.source, f.company_key, c.name AS company_name, c.url AS company_url, c.site AS company_site,
       f.* EXCLUDE (source, company_key),
       coalesce(b.skills, 0) AS skills_count,
       coalesce(b.specializations, 0) AS specializations_count,
       coalesce(b.locations, 0) AS locations_count
FROM figures f
LEFT JOIN breadth b ON b.source = f.source AND b.company_key = f.company_key
LEFT JOIN companies c ON c.company_key = f.company_key
