-- The typed lines of the readable seed files, each with its outcome.
WITH lines AS {{seed_fields}}, bound AS (
    SELECT
        ticker,
        line.line_no,
        len(line.fields) > len(header.fields) AS overlong,
        nullif(trim(line.fields[list_position(header.fields, 'date')], ' '), '') AS date_text,
        trim(line.fields[list_position(header.fields, 'pe_ratio')], ' ') AS ratio_text,
        nullif(line.fields[list_position(header.fields, 'pe_source')], '') AS label
    FROM ratio_files JOIN lines AS header USING (ticker) JOIN lines AS line USING (ticker)
    WHERE strlen(content) > 100
        AND header.line_no = 1
        AND list_has_all(header.fields, ['date', 'pe_ratio', 'pe_source'])
        AND line.line_no > 1
)
SELECT
    ticker,
    line_no,
    CASE WHEN NOT overlong AND regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
        THEN try_cast(date_text AS DATE) END AS date,
    CASE WHEN NOT overlong
        AND regexp_full_match(ratio_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(ratio_text AS DOUBLE))
        THEN try_cast(ratio_text AS DOUBLE) END AS pe_ratio,
    CASE WHEN NOT overlong THEN label END AS pe_source,
    CASE
        WHEN overlong THEN 'too_many_fields'
        WHEN date_text IS NULL THEN 'no_date'
        WHEN date IS NULL THEN 'bad_date'
        WHEN pe_ratio IS NULL THEN 'no_ratio'
        ELSE 'kept'
    END AS outcome
FROM bound
