-- Silver postings with the day and the pay that they count with.
SELECT *,
       coalesce(date_posted, make_timestamp(epoch_us(coalesce(published_at, bronze_ingested_at)))::DATE)
           AS vacancy_date,
       list_avg([salary_from, salary_to]) AS salary_midpoint
FROM vacancies
