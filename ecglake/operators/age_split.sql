-- Ages filled with the median of known ages, then split at 65 ('<65' below, otherwise '>=65').
WITH m AS (SELECT quantile_cont(age, 0.5) AS median_age FROM coerce_age)
SELECT record_id,
       coalesce(age, median_age) AS age_filled,
       CASE WHEN coalesce(age, median_age) < 65 THEN '<65' ELSE '>=65' END AS age_group
FROM coerce_age, m
