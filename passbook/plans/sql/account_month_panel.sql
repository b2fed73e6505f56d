-- @ledger
SELECT account_id, month, rows, income, spend, CAST(income - spend AS DECIMAL(38,2)) AS net,
    CASE WHEN income <> 0 THEN CAST(income - spend AS DOUBLE) / CAST(income AS DOUBLE) * 100 END AS savings_rate_pct
FROM (SELECT account_id, month, count(*) AS rows,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS income,
    CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS spend
FROM ledger GROUP BY account_id, month)
