-- @ledger
SELECT account_id, month, CAST(sum(spend) AS DECIMAL(38,2)) AS spend FROM spend GROUP BY account_id, month
