SELECT * FROM county_pop WHERE county = '000'
