-- Validation age bands on the unfilled numeric age: (0,40], (40,65], (65,100], else null.
SELECT record_id,
       CASE WHEN age > 0 AND age <= 40 THEN '<40'
            WHEN age > 40 AND age <= 65 THEN '40-65'
            WHEN age > 65 AND age <= 100 THEN '>65' END AS age_band
FROM coerce_age
