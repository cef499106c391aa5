SELECT * FROM state_deaths_cases
