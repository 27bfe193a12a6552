-- Group names turned into class indices by the taxonomy's severities; unknown names are -1.
SELECT s.record_id, s.diagnosis_label, CAST(coalesce(g.severity, -1) AS INTEGER) AS label
FROM severity_label s
LEFT JOIN (SELECT group_name, min(severity) AS severity FROM severity_taxonomy GROUP BY group_name) g
       ON g.group_name = s.diagnosis_label
