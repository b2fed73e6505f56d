-- @ledger
SELECT l.account_id, l.month, l.category, l.spend
FROM (SELECT account_id, month, category, CAST(sum(spend) AS DECIMAL(38,2)) AS spend FROM spend GROUP BY account_id, month, category) l
JOIN (SELECT account_id, month FROM (
        SELECT account_id, month, row_number() OVER (PARTITION BY account_id ORDER BY month DESC) AS r
        FROM (SELECT DISTINCT account_id, month FROM spend)) WHERE r <= 5) m
USING (account_id, month)
