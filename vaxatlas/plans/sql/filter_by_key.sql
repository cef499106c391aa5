SELECT * FROM state_deaths_cases WHERE state_name = 'Estoria Grande'
