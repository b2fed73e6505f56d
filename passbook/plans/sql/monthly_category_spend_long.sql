-- @ledger
SELECT account_id, month, category, CAST(sum(spend) AS DECIMAL(38,2)) AS spend, count(*) AS rows FROM spend GROUP BY account_id, month, category
