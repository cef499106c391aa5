WITH counties AS (
    SELECT p.state || p.county AS fips, p.stname AS state, p.ctyname AS county,
           v.percent_strong_hesitant * p.popestimate2020 AS strong_hesitant
    FROM county_pop p JOIN vaccine_hesitancy v ON p.state || p.county = v.fips
    WHERE v.percent_strong_hesitant IS NOT NULL AND p.popestimate2020 IS NOT NULL
)
SELECT fips, state, county, strong_hesitant,
       rank() OVER (PARTITION BY state ORDER BY strong_hesitant DESC) AS priority,
       strong_hesitant / nullif(sum(strong_hesitant) OVER (PARTITION BY state), 0) AS share,
       sum(strong_hesitant) OVER (PARTITION BY state ORDER BY strong_hesitant DESC)
           / nullif(sum(strong_hesitant) OVER (PARTITION BY state), 0) AS running_share
FROM counties
