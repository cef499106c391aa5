WITH county_pop AS (
SELECT CASE WHEN f[1] <> '' AND f[1] <> '\N' THEN f[1] END AS state,
       CASE WHEN f[2] <> '' AND f[2] <> '\N' THEN f[2] END AS county,
       CASE WHEN f[3] <> '' AND f[3] <> '\N' THEN f[3] END AS stname,
       CASE WHEN f[4] <> '' AND f[4] <> '\N' THEN f[4] END AS ctyname,
       CASE WHEN f[5] <> '' AND f[5] <> '\N' AND regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS popestimate2020
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM county_pop_lines WHERE line <> '') AS split_lines
),
vaccine_hesitancy AS (
SELECT CASE WHEN f[1] <> '' AND f[1] <> '\N' THEN f[1] END AS fips,
       CASE WHEN f[2] <> '' AND f[2] <> '\N' THEN f[2] END AS county_name,
       CASE WHEN f[3] <> '' AND f[3] <> '\N' THEN f[3] END AS state_name,
       CASE WHEN f[4] <> '' AND f[4] <> '\N' AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f[4] AS DOUBLE) END AS percent_hesitant,
       CASE WHEN f[5] <> '' AND f[5] <> '\N' AND regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f[5] AS DOUBLE) END AS percent_strong_hesitant,
       CASE WHEN f[6] <> '' AND f[6] <> '\N' AND regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f[6] AS DOUBLE) END AS percent_vax,
       CASE WHEN f[7] <> '' AND f[7] <> '\N' AND regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f[7] AS DOUBLE) END AS percent_hispanic,
       CASE WHEN f[8] <> '' AND f[8] <> '\N' AND regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f[8] AS DOUBLE) END AS percent_asian,
       CASE WHEN f[9] <> '' AND f[9] <> '\N' AND regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f[9] AS DOUBLE) END AS percent_black,
       CASE WHEN f[10] <> '' AND f[10] <> '\N' AND regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f[10] AS DOUBLE) END AS percent_white,
       CASE WHEN f[11] <> '' AND f[11] <> '\N' THEN f[11] END AS state_code
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM vaccine_hesitancy_lines WHERE line <> '') AS split_lines
),
state_deaths_cases AS (
SELECT CASE WHEN f[1] <> '' AND f[1] <> '\N' AND regexp_full_match(f[1], '[0-9]{4,7}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
                THEN try(make_date(CAST(regexp_extract(f[1], '^([0-9]+)', 1) AS BIGINT),
                                   coalesce(CAST(nullif(regexp_extract(f[1], '^[0-9]+-([0-9]+)', 1), '') AS BIGINT), 1),
                                   coalesce(CAST(nullif(regexp_extract(f[1], '^[0-9]+-[0-9]+-([0-9]+)', 1), '') AS BIGINT), 1))) END AS submission_date,
       CASE WHEN f[2] <> '' AND f[2] <> '\N' THEN f[2] END AS state_name,
       CASE WHEN f[3] <> '' AND f[3] <> '\N' AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS tot_cases,
       CASE WHEN f[4] <> '' AND f[4] <> '\N' AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS conf_cases,
       CASE WHEN f[5] <> '' AND f[5] <> '\N' AND regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS tot_death,
       CASE WHEN f[6] <> '' AND f[6] <> '\N' AND regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS INTEGER) END AS conf_death,
       CASE WHEN f[7] <> '' AND f[7] <> '\N' AND regexp_full_match(f[7], '[0-9]{4,7}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
                THEN try(make_date(CAST(regexp_extract(f[7], '^([0-9]+)', 1) AS BIGINT),
                                   coalesce(CAST(nullif(regexp_extract(f[7], '^[0-9]+-([0-9]+)', 1), '') AS BIGINT), 1),
                                   coalesce(CAST(nullif(regexp_extract(f[7], '^[0-9]+-[0-9]+-([0-9]+)', 1), '') AS BIGINT), 1))) END AS created_at
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM state_deaths_cases_lines WHERE line <> '') AS split_lines
),
ranges AS (
    SELECT state_name AS state, min(tot_death) AS deaths_min, max(tot_death) AS deaths_max,
           min(tot_cases) AS cases_min, max(tot_cases) AS cases_max
    FROM state_deaths_cases
    WHERE submission_date > DATE '2021-06-07'
    GROUP BY state_name
),
pop AS (
    SELECT stname AS state, popestimate2020 AS population_estimate
    FROM county_pop WHERE county = '000'
),
growth AS (
    SELECT r.state, r.deaths_max - r.deaths_min AS deaths_since,
           r.cases_max - r.cases_min AS cases_since, p.population_estimate
    FROM ranges r JOIN pop p ON r.state = p.state
),
per100k AS (
    SELECT state,
           CAST(deaths_since AS DOUBLE) / nullif(population_estimate, 0) * 100000 AS deaths_per_100000,
           CAST(cases_since AS DOUBLE) / nullif(population_estimate, 0) * 100000 AS cases_per_100000
    FROM growth
),
keyed AS (
    SELECT state || county AS fips, stname, ctyname, popestimate2020
    FROM county_pop
),
pairs AS (
    SELECT k.fips, k.stname, k.ctyname, k.popestimate2020,
           v.percent_hesitant, v.percent_strong_hesitant, v.percent_vax
    FROM keyed k JOIN vaccine_hesitancy v ON k.fips = v.fips
),
county AS (
    SELECT fips, stname AS state, ctyname AS county, popestimate2020 AS population_size,
           percent_hesitant AS percent_hesitant_unsure, percent_strong_hesitant,
           percent_hesitant * popestimate2020 AS hesitant_unsure,
           percent_strong_hesitant * popestimate2020 AS strong_hesitant
    FROM pairs
),
heads AS (
    SELECT state, CAST(sum(population_size) AS BIGINT) AS population_size,
           sum(hesitant_unsure) AS hesitant_unsure, sum(strong_hesitant) AS strong_hesitant
    FROM county GROUP BY state
),
rates AS (
    SELECT state,
           hesitant_unsure / nullif(population_size, 0) AS percent_hesitant_unsure,
           strong_hesitant / nullif(population_size, 0) AS percent_strong_hesitant
    FROM heads
),
outcomes AS (
    SELECT c.state,
           CAST(round(CAST(CAST(r.percent_hesitant_unsure * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS percent_hesitant_unsure,
           CAST(round(CAST(CAST(r.percent_strong_hesitant * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS percent_strong_hesitant,
           CAST(round(CAST(CAST(c.cases_per_100000 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS cases_per_100000,
           CAST(round(CAST(CAST(c.deaths_per_100000 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS deaths_per_100000
    FROM per100k c JOIN rates r ON c.state = r.state
),
profile AS (
    SELECT r.state, p.population_estimate AS state_population_estimate,
           CAST(round(CAST(CAST(r.percent_hesitant_unsure * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS percent_hesitant_unsure,
           CAST(round(CAST(CAST(r.percent_strong_hesitant * 100 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS percent_strong_hesitant
    FROM rates r JOIN pop p ON r.state = p.state
)
SELECT 'county_pop' AS name, count(*) AS rows FROM county_pop
UNION ALL
SELECT 'vaccine_hesitancy' AS name, count(*) AS rows FROM vaccine_hesitancy
UNION ALL
SELECT 'state_deaths_cases' AS name, count(*) AS rows FROM state_deaths_cases
UNION ALL
SELECT 'keyed_counties' AS name, count(*) AS rows FROM keyed
UNION ALL
SELECT 'county_hesitancy' AS name, count(*) AS rows FROM county
UNION ALL
SELECT 'state_head_counts' AS name, count(*) AS rows FROM heads
UNION ALL
SELECT 'state_rates' AS name, count(*) AS rows FROM rates
UNION ALL
SELECT 'state_counter_range' AS name, count(*) AS rows FROM ranges
UNION ALL
SELECT 'state_population' AS name, count(*) AS rows FROM pop
UNION ALL
SELECT 'state_growth' AS name, count(*) AS rows FROM growth
UNION ALL
SELECT 'state_per_100k' AS name, count(*) AS rows FROM per100k
UNION ALL
SELECT 'outcomes_vs_hesitancy' AS name, count(*) AS rows FROM outcomes
UNION ALL
SELECT 'state_profile' AS name, count(*) AS rows FROM profile
