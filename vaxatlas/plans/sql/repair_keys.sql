WITH known AS (
    SELECT DISTINCT stname AS name FROM county_pop WHERE stname IS NOT NULL
),
folded AS (
    SELECT trim(regexp_replace(nfc_normalize(lower(name)), '[\s\x{00A0}\x{202F}]+', ' ', 'g')) AS folded, min(name) AS name
    FROM known GROUP BY 1 HAVING count(*) = 1
),
repairs AS (
    SELECT 'county_pop' AS source, state || county AS given,
           CASE WHEN regexp_full_match(state, '[0-9]') THEN '0' || state ELSE state END
           || CASE WHEN regexp_full_match(county, '[0-9]{1,2}') THEN lpad(county, 3, '0') ELSE county END AS repaired
    FROM county_pop
    UNION ALL
    SELECT 'vaccine_hesitancy', fips, CASE WHEN regexp_full_match(fips, '[0-9]{1,4}') THEN lpad(fips, 5, '0') ELSE fips END
    FROM vaccine_hesitancy
    UNION ALL
    SELECT 'state_deaths_cases', f.state_name, k.name
    FROM state_deaths_cases f
    JOIN folded k ON trim(regexp_replace(nfc_normalize(lower(f.state_name)), '[\s\x{00A0}\x{202F}]+', ' ', 'g')) = k.folded
    WHERE f.state_name NOT IN (SELECT name FROM known)
)
SELECT source, given, repaired, count(*) AS rows FROM repairs WHERE given <> repaired GROUP BY ALL
