-- The relation `unrounded`, which the including statement defines, in the stored decimal types.
-- `overflows` names the columns whose value does not fit.
WITH rounded AS (
    SELECT
        *,
        {
            'open': try_cast(open::VARCHAR AS DECIMAL(12, 2)),
            'high': try_cast(high::VARCHAR AS DECIMAL(12, 2)),
            'low': try_cast(low::VARCHAR AS DECIMAL(12, 2)),
            'close': try_cast(close::VARCHAR AS DECIMAL(12, 2)),
            'pe_ratio': try_cast(pe_ratio::VARCHAR AS DECIMAL(8, 2)),
            'eps_ttm': try_cast(eps_ttm::VARCHAR AS DECIMAL(10, 4))
        } AS kept
    FROM unrounded
)
SELECT
    * EXCLUDE kept REPLACE (
        kept.open AS open, kept.high AS high, kept.low AS low, kept.close AS close,
        kept.pe_ratio AS pe_ratio, kept.eps_ttm AS eps_ttm
    ),
    list_distinct([
        if(kept.open IS NULL AND open::VARCHAR NOT LIKE '%nan', 'open', NULL),
        if(kept.high IS NULL AND high::VARCHAR NOT LIKE '%nan', 'high', NULL),
        if(kept.low IS NULL AND low::VARCHAR NOT LIKE '%nan', 'low', NULL),
        if(kept.close IS NULL AND close::VARCHAR NOT LIKE '%nan', 'close', NULL),
        if(kept.pe_ratio IS NULL AND pe_ratio::VARCHAR NOT LIKE '%nan', 'pe_ratio', NULL),
        if(kept.eps_ttm IS NULL AND eps_ttm::VARCHAR NOT LIKE '%nan', 'eps_ttm', NULL)
    ]) AS overflows
FROM rounded
