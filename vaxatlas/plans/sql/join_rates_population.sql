WITH keyed AS (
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
pop AS (
    SELECT stname AS state, popestimate2020 AS population_estimate
    FROM county_pop WHERE county = '000'
)
SELECT r.state, r.percent_hesitant_unsure, r.percent_strong_hesitant, p.population_estimate
FROM rates r JOIN pop p ON r.state = p.state
