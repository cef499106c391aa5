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
