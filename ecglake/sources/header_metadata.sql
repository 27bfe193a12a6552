-- Age, sex and diagnosis codes from the comment lines of each chosen header: the last
-- line starting 'Age:', 'Sex:' or 'Dx:' wins; its value lies between the first and
-- second colon, trimmed.
WITH chosen AS (
    SELECT regexp_extract(path, '^/lake/ecg/records/([^/]+)/([^/]+)/([^/]+)\.hea$', 3) AS record_id,
           path, content
    FROM ecg_headers
    WHERE regexp_matches(path, '^/lake/ecg/records/[^/]+/[^/]+/[^/]+\.hea$')
    QUALIFY path = min(path) OVER (PARTITION BY record_id)
), lines AS (
    SELECT record_id,
           list_transform(string_split(content, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines
    FROM chosen
), texts AS (
    SELECT record_id, lines,
           list_transform(list_filter(lines, lambda x: starts_with(x, '#')), lambda x: ltrim(substr(x, 2), ' ')) AS texts
    FROM lines
), fields AS (
    SELECT record_id, lines,
           list_filter(texts, lambda x: starts_with(x, 'Age:'))[-1] AS age_line,
           list_filter(texts, lambda x: starts_with(x, 'Sex:'))[-1] AS sex_line,
           list_filter(texts, lambda x: starts_with(x, 'Dx:'))[-1] AS dx_line
    FROM texts
)
SELECT record_id,
       regexp_replace(split_part(age_line, ':', 2), '^\s+|\s+$', '', 'g') AS age,
       regexp_replace(split_part(sex_line, ':', 2), '^\s+|\s+$', '', 'g') AS sex,
       CASE WHEN dx_line IS NULL THEN NULL ELSE
           list_filter(
               list_transform(string_split(split_part(dx_line, ':', 2), ','),
                              lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')),
               lambda c: c <> '')
       END AS diagnosis_code
FROM fields
