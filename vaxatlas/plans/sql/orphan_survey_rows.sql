WITH keyed AS (
    SELECT state || county AS fips, stname, ctyname, popestimate2020
    FROM county_pop
)
SELECT v.* FROM vaccine_hesitancy v
WHERE v.fips IS NULL OR NOT EXISTS (SELECT 1 FROM keyed k WHERE k.fips = v.fips)
