-- @ledger
SELECT l.account_id, l.file_id, l.line_no, l.date, l.amount,
    CAST(coalesce(a.opening_balance, 0) + sum(l.amount) OVER (PARTITION BY l.account_id ORDER BY l.date, l.file_id, l.line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
FROM ledger l LEFT JOIN accounts a USING (account_id)
