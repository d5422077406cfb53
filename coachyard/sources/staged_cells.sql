-- One row per declared column of each readable staged row. typed is the value in standard text
-- form, and null for a null or a misfit.
WITH given AS (
    SELECT row_id, c.*, json_exists(body, '/' || column_name) AS is_given,
           body ->> ('/' || column_name) AS raw,
           if(is_given, nullif(raw, ''), default_text) AS entry
    FROM (SELECT DISTINCT row_id, table_name, if(json_valid(payload), payload, '[]') AS body
          FROM staged_rows)
    JOIN $declared_columns c USING (table_name)
    WHERE json_type(body) = 'OBJECT'
), parsed AS (
    SELECT *,
           CASE kind
               WHEN 'str' THEN true
               WHEN 'dec' THEN regexp_full_match(entry, '-?[0-9]+(\.[0-9]+)?')
               WHEN 'ts' THEN regexp_full_match(entry, '\d\d/\d\d/\d{4}( \d\d:[0-5]\d:[0-5]\d)?')
                              AND substr(entry, 7, 4) != '0000' AND substr(entry, 12, 2) < '24'
               ELSE regexp_full_match(entry, '-?[0-9]+') END AS well_formed,
           try_strptime(entry, ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S']) AS instant,
           try_cast(regexp_replace(entry, '^(-?)0*([0-9]+)(\.[0-9]{1,7})?[0-9]*', '\1\2\3')
                    AS DECIMAL(38,7)) AS unrounded,
           if(places = 6, round(unrounded, 6), round(unrounded, 2)) AS number
    FROM given
)
SELECT *,
       CASE WHEN entry IS NULL THEN NULL
            WHEN NOT well_formed OR (kind = 'ts' AND instant IS NULL) THEN 'BAD_FORMAT'
            WHEN kind = 'str' THEN if(length(entry) > size, 'TOO_LONG', NULL)
            WHEN kind = 'id' THEN if(try_cast(number AS BIGINT) IS NULL, 'OUT_OF_RANGE', NULL)
            WHEN kind != 'ts' AND (number IS NULL OR abs(number) >= pow(10, size - places)::BIGINT)
                THEN 'OUT_OF_RANGE' END AS problem,
       CASE WHEN problem IS NOT NULL THEN NULL
            WHEN kind = 'str' THEN entry
            WHEN kind = 'ts' THEN instant::VARCHAR
            WHEN kind = 'dec' THEN number::VARCHAR
            ELSE try_cast(number AS BIGINT)::VARCHAR END AS typed
FROM parsed
