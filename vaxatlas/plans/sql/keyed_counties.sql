WITH keyed AS (
    SELECT state || county AS fips, stname, ctyname, popestimate2020
    FROM county_pop
)
SELECT * FROM keyed
