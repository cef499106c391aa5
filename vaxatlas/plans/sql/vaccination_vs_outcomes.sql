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
),
shares AS (
    SELECT p.stname AS state,
           sum(v.percent_vax * p.popestimate2020) / nullif(sum(p.popestimate2020), 0) AS rate
    FROM county_pop p JOIN vaccine_hesitancy v ON p.state || p.county = v.fips
    GROUP BY p.stname
)
SELECT c.state,
       CAST(round(CAST(CAST(s.rate * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS percent_vaccinated,
       CAST(round(CAST(CAST(c.cases_per_100000 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS cases_per_100000,
       CAST(round(CAST(CAST(c.deaths_per_100000 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS deaths_per_100000
FROM per100k c JOIN shares s ON c.state = s.state
ORDER BY percent_vaccinated DESC NULLS LAST, c.state
