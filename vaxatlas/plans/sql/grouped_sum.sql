WITH keyed AS (
    SELECT state || county AS fips, stname, ctyname, popestimate2020
    FROM county_pop
),
pairs AS (
    SELECT k.fips, k.stname, k.ctyname, k.popestimate2020,
           v.percent_hesitant, v.percent_strong_hesitant, v.percent_vax
    FROM keyed k JOIN vaccine_hesitancy v ON k.fips = v.fips
)
SELECT stname AS state, CAST(sum(popestimate2020) AS BIGINT) AS population,
       sum(percent_hesitant * popestimate2020) AS hesitant,
       sum(percent_strong_hesitant * popestimate2020) AS strong
FROM pairs GROUP BY stname
