SELECT * FROM state_deaths_cases WHERE submission_date > DATE '2021-06-07'
