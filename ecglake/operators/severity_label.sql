-- Most severe taxonomy group among a record's trimmed codes (ties: least declaration
-- position); no match, an empty or a missing list gives Others.
WITH codes AS (
    SELECT record_id, trim(unnest(diagnosis_code)) AS code FROM header_metadata
), matched AS (
    SELECT c.record_id, t.group_name, t.severity
    FROM codes c JOIN severity_taxonomy t ON t.code = c.code
    QUALIFY row_number() OVER (PARTITION BY c.record_id ORDER BY t.severity DESC, t.group_position) = 1
)
SELECT h.record_id,
       coalesce(m.group_name, 'Others') AS diagnosis_label,
       CAST(coalesce(m.severity, (SELECT min(severity) FROM severity_taxonomy WHERE group_name = 'Others')) AS INTEGER) AS label
FROM header_metadata h LEFT JOIN matched m USING (record_id)
