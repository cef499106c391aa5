WITH months AS (
    SELECT state_name AS state,
           CAST(date_trunc('month', submission_date) AS DATE) AS month,
           max(tot_cases) AS cases_max, min(tot_cases) AS cases_min,
           max(tot_death) AS deaths_max, min(tot_death) AS deaths_min,
           count(*) AS submissions
    FROM state_deaths_cases
    WHERE submission_date > DATE '2021-06-07'
    GROUP BY state_name, CAST(date_trunc('month', submission_date) AS DATE)
)
SELECT state, month,
       max(cases_max) OVER so_far - coalesce(max(cases_max) OVER earlier, min(cases_min) OVER (PARTITION BY state)) AS cases_growth,
       max(deaths_max) OVER so_far - coalesce(max(deaths_max) OVER earlier, min(deaths_min) OVER (PARTITION BY state)) AS deaths_growth,
       submissions
FROM months
WINDOW so_far AS (PARTITION BY state ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY state ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
