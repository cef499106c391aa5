WITH pairs AS (
    SELECT p.stname AS state, p.popestimate2020 AS people, v.*
    FROM county_pop p JOIN vaccine_hesitancy v ON p.state || p.county = v.fips
),
groups AS (
    SELECT state, 'hispanic' AS population_group, percent_hispanic * people AS members, percent_hesitant, percent_strong_hesitant FROM pairs
    UNION ALL SELECT state, 'asian', percent_asian * people, percent_hesitant, percent_strong_hesitant FROM pairs
    UNION ALL SELECT state, 'black', percent_black * people, percent_hesitant, percent_strong_hesitant FROM pairs
    UNION ALL SELECT state, 'white', percent_white * people, percent_hesitant, percent_strong_hesitant FROM pairs
)
SELECT state, population_group, sum(members) AS members,
       sum(members * percent_hesitant) / nullif(sum(members), 0) AS percent_hesitant_unsure,
       sum(members * percent_strong_hesitant) / nullif(sum(members), 0) AS percent_strong_hesitant
FROM groups GROUP BY state, population_group
