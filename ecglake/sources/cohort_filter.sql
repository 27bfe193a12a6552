-- Header records whose id is listed, exactly, in the development cohort, with the earliest listing.
SELECT h.record_id, min(c.listed_at) AS listed_at
FROM header_metadata h JOIN cohorts c ON c.record_id = h.record_id AND c.cohort = 'development'
GROUP BY h.record_id
