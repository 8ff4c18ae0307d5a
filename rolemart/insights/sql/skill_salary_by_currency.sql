-- Exact pay quartiles per skill, currency and period, and the premium over the market.
WITH salaried AS (
    SELECT *, quantile_disc(salary_midpoint, 0.5) OVER (PARTITION BY salary_currency, salary_period) AS market_median
    FROM {posting_facts}
    WHERE salary_midpoint IS NOT NULL
), sorted AS (
    SELECT skill_key, salary_currency, salary_period, market_median,
           count(*) AS n, list_sort(list(salary_midpoint)) AS pay
    FROM salaried JOIN vacancy_skills USING (vacancy_uid)
    GROUP BY 1, 2, 3, 4
)
SELECT skill_key, salary_currency, salary_period, name AS skill_name, n AS salary_count,
       pay[ceil(n * 0.25)::BIGINT] AS salary_p25,
       pay[ceil(n * 0.5)::BIGINT] AS salary_median,
       pay[ceil(n * 0.75)::BIGINT] AS salary_p75,
       market_median,
       salary_median / nullif(market_median, 0) AS premium
FROM sorted LEFT JOIN skills USING (skill_key)
