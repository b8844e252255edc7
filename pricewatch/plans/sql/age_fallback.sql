WITH r AS (SELECT request_id, received_at, trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS b FROM price_requests),
ok AS (SELECT * FROM r WHERE json_valid(b) AND json_type(b) = 'OBJECT'),
typed AS (
  SELECT request_id, received_at,
         json_type(b, '$.car_age') IS NULL AND json_type(b, '$.year') IS NOT NULL AS derived,
         CASE WHEN json_type(b, '$.year') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                THEN CAST(json_extract(b, '$.year') AS DOUBLE)
              WHEN json_type(b, '$.year') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(b, '$.year'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN CAST(json_extract_string(b, '$.year') AS DOUBLE) END AS year_num,
         CASE WHEN json_type(b, '$.car_age') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                THEN CAST(json_extract(b, '$.car_age') AS DOUBLE)
              WHEN json_type(b, '$.car_age') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(b, '$.car_age'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN CAST(json_extract_string(b, '$.car_age') AS DOUBLE) END AS age_num
  FROM ok
)
SELECT request_id, received_at, CASE WHEN derived THEN 2024 - year_num ELSE age_num END AS car_age, derived
FROM typed
