"""Analytics on the valuation table.

The table has one row per ticker and date, so the row count per ticker is bounded regardless of
table size: twenty years is about 240 monthly rows. Windows partitioned by ticker rely on this
bound. Cross-ticker computations use map-side partial aggregation first.
"""
