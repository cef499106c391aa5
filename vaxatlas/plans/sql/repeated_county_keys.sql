WITH keyed AS (
    SELECT state || county AS fips, stname, ctyname, popestimate2020
    FROM county_pop
)
SELECT fips, count(*) AS copies FROM keyed WHERE fips IS NOT NULL
GROUP BY fips HAVING count(*) > 1
