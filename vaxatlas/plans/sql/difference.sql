WITH ranges AS (
    SELECT state_name AS state, min(tot_death) AS deaths_min, max(tot_death) AS deaths_max,
           min(tot_cases) AS cases_min, max(tot_cases) AS cases_max
    FROM state_deaths_cases
    WHERE submission_date > DATE '2021-06-07'
    GROUP BY state_name
)
SELECT state, deaths_max - deaths_min AS deaths_since, cases_max - cases_min AS cases_since
FROM ranges
