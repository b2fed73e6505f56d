-- @ledger
SELECT account_id, category, count(*) AS rows FROM enriched GROUP BY account_id, category
