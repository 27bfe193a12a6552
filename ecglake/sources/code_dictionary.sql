-- One display name per diagnosis code: the least non-null name, and the count of distinct names.
SELECT snomed_ct AS code, min(full_name) AS name, CAST(count(DISTINCT full_name) AS INTEGER) AS n_names
FROM condition_names
WHERE full_name IS NOT NULL
GROUP BY snomed_ct
