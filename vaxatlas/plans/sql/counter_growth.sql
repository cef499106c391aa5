SELECT state_name AS state, max(tot_cases) - min(tot_cases) AS cases_growth,
       max(tot_death) - min(tot_death) AS deaths_growth
FROM state_deaths_cases WHERE submission_date > DATE '2021-06-07'
GROUP BY state_name
