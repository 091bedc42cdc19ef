-- The unquoted fields of every line of the seed files, headers included.
WITH files AS (
    SELECT ticker, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM ratio_files
), lines AS (
    SELECT ticker, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
)
SELECT
    ticker,
    line_no::INTEGER AS line_no,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM lines
WHERE line <> ''
