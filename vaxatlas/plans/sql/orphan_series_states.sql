WITH pop AS (
    SELECT stname AS state, popestimate2020 AS population_estimate
    FROM county_pop WHERE county = '000'
)
SELECT state_name, count(*) AS rows FROM state_deaths_cases s
WHERE state_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pop p WHERE p.state = s.state_name)
GROUP BY state_name
