-- Each skill's postings, share and rank per month, next to those of the month before.
WITH postings AS (
    SELECT vacancy_uid, date_trunc('month', vacancy_date)::DATE AS month_start FROM {posting_facts}
), totals AS (
    SELECT month_start, count(*) AS n FROM postings GROUP BY 1
), counts AS (
    SELECT month_start, skill_key, count(*) AS n FROM postings JOIN vacancy_skills USING (vacancy_uid) GROUP BY 1, 2
)
SELECT this.month_start, this.skill_key, skills.name AS skill_name,
       this.n AS vacancies_count,
       this.n / total.n AS demand_share,
       rank() OVER (PARTITION BY this.month_start ORDER BY this.n DESC)::INT AS demand_rank,
       coalesce(earlier.n, 0) AS previous_count,
       coalesce(earlier.n, 0) / earlier_total.n AS previous_share,
       this.n - coalesce(earlier.n, 0) AS count_change
FROM counts this
JOIN totals total ON total.month_start = this.month_start
LEFT JOIN counts earlier
  ON earlier.skill_key = this.skill_key AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN totals earlier_total ON earlier_total.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN skills ON skills.skill_key = this.skill_key
