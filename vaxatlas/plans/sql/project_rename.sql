SELECT state AS state_code, county AS county_code, stname AS state_name,
       ctyname AS county_name, popestimate2020 AS population
FROM county_pop
