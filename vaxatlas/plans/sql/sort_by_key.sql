WITH keyed AS (
    SELECT state || county AS fips, stname, ctyname, popestimate2020
    FROM county_pop
)
SELECT * FROM keyed
ORDER BY fips NULLS FIRST, stname NULLS FIRST, ctyname NULLS FIRST, popestimate2020 NULLS FIRST
