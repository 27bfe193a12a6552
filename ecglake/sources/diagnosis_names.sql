-- Each record's codes replaced by their dictionary names in order; one non-integer or
-- unnamed code makes the whole list null; a missing list stays null, an empty one empty.
WITH dict AS (
    SELECT snomed_ct AS code, min(full_name) AS name FROM condition_names WHERE full_name IS NOT NULL GROUP BY snomed_ct
), exploded AS (
    SELECT record_id, generate_subscripts(diagnosis_code, 1) AS pos, unnest(diagnosis_code) AS code_text
    FROM header_metadata
), looked AS (
    SELECT e.record_id, e.pos, d.name
    FROM exploded e
    LEFT JOIN dict d
      ON d.code = CASE WHEN regexp_full_match(e.code_text, '[+-]?[0-9]+') THEN TRY_CAST(e.code_text AS BIGINT) END
), folded AS (
    SELECT record_id, bool_and(name IS NOT NULL) AS complete, list(name ORDER BY pos) AS names
    FROM looked GROUP BY record_id
)
SELECT h.record_id,
       CASE WHEN h.diagnosis_code IS NULL THEN NULL
            WHEN len(h.diagnosis_code) = 0 THEN CAST([] AS VARCHAR[])
            WHEN f.complete THEN f.names END AS diagnosis_name
FROM header_metadata h LEFT JOIN folded f USING (record_id)
