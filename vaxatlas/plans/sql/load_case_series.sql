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
