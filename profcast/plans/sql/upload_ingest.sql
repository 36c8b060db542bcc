-- Status, record and field counts of every landing file.
WITH l AS (
    SELECT file_id, max(CASE WHEN line_no = 0 THEN line END) AS header, max((line_no = 0)::INT) AS has_header,
           count(*) FILTER (WHERE line_no > 0 AND trim(line, E' \t\r\n') <> '') AS n
    FROM (SELECT DISTINCT * FROM upload_lines) GROUP BY file_id
),
f AS (
    SELECT u.*, lower(string_split(file_name, '.')[-1]) AS extension, l.header, l.has_header, l.n FROM upload_files u LEFT JOIN l USING (file_id)
),
s AS (
    SELECT *, regexp_replace(regexp_replace(header, '^' || chr(65279), ''), chr(13) || '$', '') AS hdr, CASE WHEN extension NOT IN ('csv', 'xls', 'xlsx') THEN 'rejected_extension'
                   WHEN byte_size = 0 THEN 'rejected_empty'
                   WHEN coalesce(has_header, 0) = 0 THEN 'unreadable' ELSE 'accepted' END AS status
    FROM f
)
SELECT file_id, user_id, file_name, extension, status,
       CASE WHEN status = 'accepted' THEN n END::BIGINT AS rows_count,
       CASE WHEN status = 'accepted' THEN
           length(regexp_replace(hdr, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(hdr, '"[^"]*"', '', 'g'), ',', '')) + 1
       END::INTEGER AS columns_count,
       round(byte_size / 1048576, 4) + 0.0 AS size_mb
FROM s
