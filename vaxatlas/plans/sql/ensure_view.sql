WITH pop AS (
    SELECT stname AS state, popestimate2020 AS population_estimate
    FROM county_pop WHERE county = '000'
)
SELECT * FROM pop
