-- Header age text read as a decimal number; anything else (NaN, Unknown, infinities) is null.
SELECT record_id,
       CASE WHEN regexp_full_match(age, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND NOT isinf(TRY_CAST(age AS DOUBLE))
            THEN TRY_CAST(age AS DOUBLE) END AS age
FROM header_metadata
