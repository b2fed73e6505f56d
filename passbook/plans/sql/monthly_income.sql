-- @ledger
SELECT account_id, month, CAST(sum(amount) AS DECIMAL(38,2)) AS income FROM ledger WHERE amount > 0 GROUP BY account_id, month
