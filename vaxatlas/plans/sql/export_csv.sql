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
keyed AS (
    SELECT state || county AS fips, stname, ctyname, popestimate2020
    FROM county_pop
),
pairs AS (
    SELECT k.fips, k.stname, k.ctyname, k.popestimate2020,
           v.percent_hesitant, v.percent_strong_hesitant, v.percent_vax
    FROM keyed k JOIN vaccine_hesitancy v ON k.fips = v.fips
),
county AS (
    SELECT fips, stname AS state, ctyname AS county, popestimate2020 AS population_size,
           percent_hesitant AS percent_hesitant_unsure, percent_strong_hesitant,
           percent_hesitant * popestimate2020 AS hesitant_unsure,
           percent_strong_hesitant * popestimate2020 AS strong_hesitant
    FROM pairs
),
heads AS (
    SELECT state, CAST(sum(population_size) AS BIGINT) AS population_size,
           sum(hesitant_unsure) AS hesitant_unsure, sum(strong_hesitant) AS strong_hesitant
    FROM county GROUP BY state
),
rates AS (
    SELECT state,
           hesitant_unsure / nullif(population_size, 0) AS percent_hesitant_unsure,
           strong_hesitant / nullif(population_size, 0) AS percent_strong_hesitant
    FROM heads
),
outcomes AS (
    SELECT c.state,
           CAST(round(CAST(CAST(r.percent_hesitant_unsure * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS percent_hesitant_unsure,
           CAST(round(CAST(CAST(r.percent_strong_hesitant * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS percent_strong_hesitant,
           CAST(round(CAST(CAST(c.cases_per_100000 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS cases_per_100000,
           CAST(round(CAST(CAST(c.deaths_per_100000 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS deaths_per_100000
    FROM per100k c JOIN rates r ON c.state = r.state
)
SELECT * FROM outcomes
