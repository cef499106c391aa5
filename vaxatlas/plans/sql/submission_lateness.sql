SELECT state_name AS state,
       count(*) AS submissions,
       count(created_at - submission_date) AS dated,
       count(*) FILTER (WHERE created_at - submission_date = 0) AS same_day,
       count(*) FILTER (WHERE created_at - submission_date = 1) AS next_day,
       count(*) FILTER (WHERE created_at - submission_date > 1) AS later,
       count(*) FILTER (WHERE created_at - submission_date < 0) AS early,
       CAST(max(created_at - submission_date) AS INTEGER) AS max_lag_days
FROM state_deaths_cases
GROUP BY state_name
