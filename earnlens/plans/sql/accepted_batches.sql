-- The conformed rows of the batches that break no rule.
SELECT * FROM {{conform_staged_rows}} ANTI JOIN {{constraint_violations}} USING (batch_id)
