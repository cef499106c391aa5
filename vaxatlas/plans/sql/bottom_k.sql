WITH ranges AS (
    SELECT state_name AS state, min(tot_death) AS deaths_min, max(tot_death) AS deaths_max,
           min(tot_cases) AS cases_min, max(tot_cases) AS cases_max
    FROM state_deaths_cases
    WHERE submission_date > DATE '2021-06-07'
    GROUP BY state_name
),
pop AS (
    SELECT stname AS state, popestimate2020 AS population_estimate
    FROM county_pop WHERE county = '000'
),
growth AS (
    SELECT r.state, r.deaths_max - r.deaths_min AS deaths_since,
           r.cases_max - r.cases_min AS cases_since, p.population_estimate
    FROM ranges r JOIN pop p ON r.state = p.state
),
per100k AS (
    SELECT state,
           CAST(deaths_since AS DOUBLE) / nullif(population_estimate, 0) * 100000 AS deaths_per_100000,
           CAST(cases_since AS DOUBLE) / nullif(population_estimate, 0) * 100000 AS cases_per_100000
    FROM growth
)
SELECT * FROM per100k
ORDER BY deaths_per_100000 ASC NULLS FIRST, state NULLS FIRST, cases_per_100000 NULLS FIRST
LIMIT 10
