SELECT read_name, stored.* EXCLUDE id
FROM stored_valuations AS stored
JOIN (
    VALUES
        ('ticker_history', '^VELMOR', DATE '-infinity', DATE 'infinity'),
        ('trailing_year', NULL, DATE '2024-06-16', DATE '2025-06-16'),
        ('ticker_two_years', '^VELMOR', DATE '2023-06-16', DATE '2025-06-16'),
        ('one_month', NULL, DATE '2024-02-01', DATE '2024-02-29')
) AS reads(read_name, wanted, first_day, last_day)
    ON ticker = coalesce(wanted, ticker) AND date BETWEEN first_day AND last_day
