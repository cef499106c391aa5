WITH days AS (
    SELECT state_name, submission_date,
           max(tot_cases) - min(tot_cases) AS case_spread,
           max(tot_death) - min(tot_death) AS death_spread
    FROM state_deaths_cases
    WHERE submission_date IS NOT NULL
    GROUP BY state_name, submission_date
)
SELECT state_name AS state,
       count(*) AS days,
       count(*) FILTER (WHERE case_spread > 0 OR death_spread > 0) AS revised_days,
       max(case_spread) AS max_case_revision,
       max(death_spread) AS max_death_revision
FROM days
GROUP BY state_name
