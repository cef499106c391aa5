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
reports AS (
    SELECT fips, state, county, population_size,
           CAST(round(CAST(CAST(percent_hesitant_unsure * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS percent_hesitant_unsure,
           CAST(round(CAST(CAST(percent_strong_hesitant * 100 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS percent_strong_hesitant
    FROM county
)
SELECT * FROM reports
