-- Named cells of landing CSV lines with NA tokens and numbers recognised.
WITH lines AS (SELECT DISTINCT * FROM upload_lines),
h AS (
    SELECT file_id, string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', ''), ',') AS names
    FROM lines WHERE line_no = 0
),
b AS (
    SELECT file_id, line_no, regexp_replace(line, chr(13) || '$', '') AS body
    FROM lines WHERE line_no > 0 AND trim(line, E' \t\r\n') <> ''
),
f AS (
    -- Fields: a quoted field ("" is an escaped quote) or a run of non-comma characters, then a comma or the end.
    SELECT b.file_id, b.line_no, regexp_extract_all(b.body || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields FROM b
),
cells AS (
    SELECT f.file_id, f.line_no, i AS column_pos, h.names[i] AS column_name,
           CASE WHEN i <= len(f.fields) THEN
               CASE WHEN regexp_matches(f.fields[i], '^".*"$') THEN replace(f.fields[i][2:-2], '""', '"') ELSE f.fields[i] END END AS raw
    FROM f JOIN h USING (file_id), range(1, len(h.names) + 1) r(i)
)
SELECT file_id, line_no, column_pos::INTEGER AS column_pos, column_name,
    CASE WHEN raw IN ('', '#N/A', '#NA', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-NaN', '-nan') THEN NULL ELSE raw END AS value,
    CASE WHEN raw NOT IN ('', '#N/A', '#NA', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-NaN', '-nan')
              AND regexp_matches(trim(raw), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN trim(raw)::DOUBLE END AS number
FROM cells
