-- The sources that the dashboard's filter offers.
SELECT row_number() OVER (ORDER BY source)::INT AS row_no, source
FROM vacancies
WHERE source <> ''
GROUP BY source
