-- How usable each descriptive member column is. A verdict is null for a missing value.
WITH verdicts AS (
    SELECT
        city >= 0 AS city,
        bd >= 10 AND bd <= 100 AS bd,
        length(trim(gender)) > 0 AS gender,
        registered_via >= 0 AS registered_via,
        length(registration_init_time::VARCHAR) = 8
            AND try_strptime(registration_init_time::VARCHAR, '%Y%m%d') IS NOT NULL AS registration_init_time
    FROM members
)
SELECT
    column_name,
    count(*) AS members,
    count(*) - count(is_plausible) AS missing,
    count(*) FILTER (NOT is_plausible) AS implausible,
    count(*) FILTER (is_plausible) / count(*) AS usable_share
FROM verdicts
UNPIVOT INCLUDE NULLS (is_plausible FOR column_name IN (city, bd, gender, registered_via, registration_init_time))
GROUP BY column_name
