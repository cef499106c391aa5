WITH known AS (
    SELECT DISTINCT stname AS name FROM county_pop WHERE stname IS NOT NULL
),
folded AS (
    SELECT trim(regexp_replace(nfc_normalize(lower(name)), '[\s\x{00A0}\x{202F}]+', ' ', 'g')) AS folded, min(name) AS name
    FROM known GROUP BY 1 HAVING count(*) = 1
),
reported AS (
    SELECT DISTINCT coalesce(k.name, f.state_name) AS state, f.submission_date AS day
    FROM state_deaths_cases f
    LEFT JOIN folded k ON f.state_name NOT IN (SELECT name FROM known)
        AND trim(regexp_replace(nfc_normalize(lower(f.state_name)), '[\s\x{00A0}\x{202F}]+', ' ', 'g')) = k.folded
    WHERE f.state_name IS NOT NULL AND f.submission_date IS NOT NULL AND (f.tot_cases IS NOT NULL OR f.tot_death IS NOT NULL)
),
silent AS (
    SELECT s.state, CAST(d.day AS DATE) AS day
    FROM (SELECT state, min(day) AS first FROM reported GROUP BY state) s,
         (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM reported) d
    WHERE d.day > s.first
    EXCEPT SELECT state, day FROM reported
),
runs AS (
    SELECT state, day, day - CAST(row_number() OVER (PARTITION BY state ORDER BY day) AS INTEGER) AS run FROM silent
)
SELECT state, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       max(day) = (SELECT max(day) FROM reported) AS ongoing
FROM runs GROUP BY state, run
