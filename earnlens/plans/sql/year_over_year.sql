-- Each stored ratio against that of a year before.
WITH valuations AS (FROM stored_valuations)
SELECT * FROM {{yearly_changes}}
