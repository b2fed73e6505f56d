-- @ledger
SELECT * FROM enriched
