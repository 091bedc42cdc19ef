-- Stored rows per year and source label.
SELECT
    year,
    pe_source,
    count(*) AS source_rows,
    (rank() OVER (PARTITION BY year ORDER BY count(*) DESC))::INTEGER AS source_rank,
    (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS total_rows,
    (sum(count(pe_ratio)) OVER (PARTITION BY year))::BIGINT AS covered_rows,
    total_rows - covered_rows AS missing_rows
FROM (SELECT *, year(date)::INTEGER AS year FROM stored_valuations)
GROUP BY year, pe_source
