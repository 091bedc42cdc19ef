-- Staged rows in the stored types.
SELECT * EXCLUDE overflows, overflows <> [] AS overflowed FROM {{rounded_staged_rows}}
