SELECT state, county, state || county AS fips FROM county_pop
