-- Unrounded valuation rows for the provider's bars.
WITH prices AS {{load_monthly_prices}}
SELECT * FROM {{valued_prices}}
