WITH r AS (SELECT request_id, received_at, trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS b FROM price_requests),
ok AS (SELECT * FROM r WHERE json_valid(b) AND json_type(b) = 'OBJECT')
SELECT request_id, received_at,
       CASE WHEN json_type(b, '$.manufacturer') IS NULL THEN 'unknown'
            WHEN json_type(b, '$.manufacturer') = 'VARCHAR' THEN json_extract_string(b, '$.manufacturer') END AS manufacturer,
       CASE WHEN json_type(b, '$.model') IS NULL THEN 'other'
            WHEN json_type(b, '$.model') = 'VARCHAR' THEN json_extract_string(b, '$.model') END AS model,
       CASE WHEN json_type(b, '$.fuel') IS NULL THEN 'unknown'
            WHEN json_type(b, '$.fuel') = 'VARCHAR' THEN json_extract_string(b, '$.fuel') END AS fuel,
       CASE WHEN json_type(b, '$.title_status') IS NULL THEN 'unknown'
            WHEN json_type(b, '$.title_status') = 'VARCHAR' THEN json_extract_string(b, '$.title_status') END AS title_status,
       CASE WHEN json_type(b, '$.transmission') IS NULL THEN 'unknown'
            WHEN json_type(b, '$.transmission') = 'VARCHAR' THEN json_extract_string(b, '$.transmission') END AS transmission,
       CASE WHEN json_type(b, '$.drive') IS NULL THEN 'unknown'
            WHEN json_type(b, '$.drive') = 'VARCHAR' THEN json_extract_string(b, '$.drive') END AS drive,
       CASE WHEN json_type(b, '$.type') IS NULL THEN 'unknown'
            WHEN json_type(b, '$.type') = 'VARCHAR' THEN json_extract_string(b, '$.type') END AS type,
       CASE WHEN json_type(b, '$.paint_color') IS NULL THEN 'unknown'
            WHEN json_type(b, '$.paint_color') = 'VARCHAR' THEN json_extract_string(b, '$.paint_color') END AS paint_color,
       CASE WHEN json_type(b, '$.state') IS NULL THEN 'unknown'
            WHEN json_type(b, '$.state') = 'VARCHAR' THEN json_extract_string(b, '$.state') END AS state
FROM ok
