-- Every posting that has a company, with that company, its name lists and its search text.
WITH lists AS (
    SELECT vacancy_uid,
           list(name ORDER BY place, name) FILTER (kind = 'skill') AS skills,
           list(name ORDER BY place, name) FILTER (kind = 'specialization') AS specializations,
           list(name ORDER BY place, name) FILTER (kind = 'location') AS locations
    FROM {named_links}
    WHERE name IS NOT NULL
    GROUP BY vacancy_uid
)
SELECT vacancy_uid, p.source, vacancy_id, p.url, title,
       company_key, c.name AS company_name, c.url AS company_url, c.site AS company_site,
       vacancy_date, published_at, valid_through, employment, employment_type_text, remote, job_location_type,
       qualification, salary_qualification, salary_from, salary_to, salary_midpoint, salary_currency, salary_period,
       coalesce(l.skills, []) AS skills,
       coalesce(l.specializations, []) AS specializations,
       coalesce(l.locations, []) AS locations,
       human_city_names, short_geo, description_text,
       lower(concat_ws(' ',
           title, c.name, qualification, employment, employment_type_text, human_city_names, short_geo,
           array_to_string(l.skills, ' '), array_to_string(l.specializations, ' '), array_to_string(l.locations, ' '),
           description_text, banner_description
       )) AS search_text
FROM {posting_facts} p
LEFT JOIN companies c USING (company_key)
LEFT JOIN lists l USING (vacancy_uid)
WHERE company_key IS NOT NULL
