WITH medians AS (
    SELECT state_name, date_trunc('month', submission_date) AS month,
           CAST(median(tot_cases) AS DOUBLE) AS median_cases, CAST(median(tot_death) AS DOUBLE) AS median_deaths
    FROM state_deaths_cases
    WHERE submission_date > DATE '2021-06-07'
    GROUP BY ALL
)
SELECT f.*, m.median_cases, m.median_deaths
FROM state_deaths_cases f
JOIN medians m ON f.state_name = m.state_name AND date_trunc('month', f.submission_date) = m.month
WHERE f.submission_date > DATE '2021-06-07'
  AND (coalesce(f.tot_cases > 5 * m.median_cases OR f.tot_cases * 5.0 < m.median_cases, false)
       OR coalesce(f.tot_death > 5 * m.median_deaths OR f.tot_death * 5.0 < m.median_deaths, false))
