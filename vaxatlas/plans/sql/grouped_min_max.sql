SELECT state_name AS state, min(tot_death) AS deaths_min, max(tot_death) AS deaths_max,
       min(tot_cases) AS cases_min, max(tot_cases) AS cases_max
FROM state_deaths_cases GROUP BY state_name
