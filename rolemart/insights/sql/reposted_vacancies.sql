-- The postings that share their company, title and description, in order of posting.
SELECT vacancy_uid,
       first_value(vacancy_uid) OVER in_order AS original_uid,
       company_key,
       (row_number() OVER in_order)::INT AS posting_no,
       count(*) OVER job AS postings_count,
       vacancy_date,
       (vacancy_date - lag(vacancy_date) OVER in_order)::INT AS days_since_previous
FROM {posting_facts}
WHERE company_key IS NOT NULL AND title IS NOT NULL AND description_text IS NOT NULL
WINDOW job AS (PARTITION BY company_key, lower(title), lower(description_text)),
       in_order AS (job ORDER BY vacancy_date, vacancy_uid)
QUALIFY postings_count > 1
