-- Whole code lists of records labelled Others, kept when seen more than four times.
SELECT h.diagnosis_code, count(*) AS n_records
FROM severity_label s JOIN header_metadata h USING (record_id)
WHERE s.diagnosis_label = 'Others'
GROUP BY h.diagnosis_code
HAVING count(*) > 4
