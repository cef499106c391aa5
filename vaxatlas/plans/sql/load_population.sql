SELECT CASE WHEN f[1] <> '' AND f[1] <> '\N' THEN f[1] END AS state,
       CASE WHEN f[2] <> '' AND f[2] <> '\N' THEN f[2] END AS county,
       CASE WHEN f[3] <> '' AND f[3] <> '\N' THEN f[3] END AS stname,
       CASE WHEN f[4] <> '' AND f[4] <> '\N' THEN f[4] END AS ctyname,
       CASE WHEN f[5] <> '' AND f[5] <> '\N' AND regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS popestimate2020
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM county_pop_lines WHERE line <> '') AS split_lines
