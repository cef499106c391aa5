WITH ordered AS (
    SELECT state_name, submission_date, tot_cases, tot_death,
           row_number() OVER (
               PARTITION BY state_name
               ORDER BY submission_date DESC, created_at DESC NULLS LAST,
                        tot_cases DESC NULLS LAST, tot_death DESC NULLS LAST
           ) AS position
    FROM state_deaths_cases
    WHERE submission_date IS NOT NULL
),
totals AS (
    SELECT state_name,
           max(tot_cases) FILTER (WHERE submission_date > DATE '2021-06-07') AS total_cases,
           max(tot_death) FILTER (WHERE submission_date > DATE '2021-06-07') AS total_deaths
    FROM state_deaths_cases
    GROUP BY state_name
)
SELECT o.state_name AS state, o.submission_date AS latest_day, o.tot_cases AS latest_cases,
       o.tot_death AS latest_deaths, t.total_cases, t.total_deaths
FROM ordered o JOIN totals t ON o.state_name IS NOT DISTINCT FROM t.state_name
WHERE o.position = 1
