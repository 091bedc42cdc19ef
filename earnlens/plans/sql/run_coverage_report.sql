-- Built rows per ticker and source label.
SELECT
    ticker,
    pe_source,
    count(*) AS source_rows,
    (rank() OVER (PARTITION BY ticker ORDER BY count(*) DESC))::INTEGER AS source_rank,
    (sum(count(*)) OVER (PARTITION BY ticker))::BIGINT AS total_rows,
    (sum(count(pe_ratio)) OVER (PARTITION BY ticker))::BIGINT AS covered_rows,
    total_rows - covered_rows AS missing_rows
FROM {{build_valuations}}
GROUP BY ticker, pe_source
