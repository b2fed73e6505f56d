-- @ledger
SELECT s.account_id, s.month, i.income, s.spend, CAST(i.income - s.spend AS DECIMAL(38,2)) AS net_savings
FROM (SELECT account_id, month, CAST(sum(spend) AS DECIMAL(38,2)) AS spend FROM spend GROUP BY account_id, month) s
LEFT JOIN (SELECT account_id, month, CAST(sum(amount) AS DECIMAL(38,2)) AS income FROM ledger WHERE amount > 0 GROUP BY account_id, month) i
USING (account_id, month)
