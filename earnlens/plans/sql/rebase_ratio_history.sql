-- Ratios divided by the growth of all their ticker's later changes of basis, and ranked again.
WITH months AS (
    SELECT *, (close * 100)::HUGEINT AS price, (pe_ratio * 100)::HUGEINT AS ratio
    FROM {{valued_months}}
    WHERE close > 0
), breaks AS (
    SELECT
        later.ticker, later.date, later.price * earlier.ratio AS p, earlier.price * later.ratio AS q
    FROM months AS later
    JOIN months AS earlier
        ON earlier.ticker = later.ticker AND earlier.month_no = later.month_no - 1
    WHERE later.date IN (SELECT date FROM {{earnings_basis_breaks}} WHERE suspected_break)
        AND (100 * p > 115 * q AND p <= 2 * q OR 100 * p < 85 * q AND 2 * p >= q)
), rebased AS (
    SELECT
        months.ticker, months.date, pe_ratio,
        coalesce(product(p / q ORDER BY breaks.date DESC), 1) AS basis_factor,
        pe_ratio::DOUBLE / basis_factor AS rebased_pe
    FROM months LEFT JOIN breaks ON breaks.ticker = months.ticker AND breaks.date > months.date
    GROUP BY months.ticker, months.date, pe_ratio
)
SELECT *, 100 * percent_rank() OVER (PARTITION BY ticker ORDER BY rebased_pe) AS rebased_percentile
FROM rebased
