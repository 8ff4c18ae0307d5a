-- The skill links that have a posting.
SELECT vacancy_uid, skill_key FROM vacancy_skills SEMI JOIN vacancies USING (vacancy_uid)
