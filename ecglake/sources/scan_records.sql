-- Scannable headers (exactly two folders below the root) paired with their waveform
-- file; the least header path of each record id is the chosen one.
WITH h AS (
    SELECT path AS header_path,
           modified_at AS header_modified_at,
           regexp_extract(path, '^/lake/ecg/records/([^/]+)/([^/]+)/([^/]+)\.hea$', 3) AS record_id
    FROM ecg_headers
    WHERE regexp_matches(path, '^/lake/ecg/records/[^/]+/[^/]+/[^/]+\.hea$')
)
SELECT h.record_id,
       h.header_path,
       s.path AS signal_path,
       h.header_path = min(h.header_path) OVER (PARTITION BY h.record_id) AS chosen,
       h.header_modified_at,
       s.modified_at AS signal_modified_at
FROM h
LEFT JOIN ecg_signals s ON s.path = left(h.header_path, length(h.header_path) - 4) || '.mat'
