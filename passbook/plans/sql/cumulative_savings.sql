-- @ledger
SELECT account_id, month, CAST(income - spend AS DECIMAL(38,2)) AS net,
    CAST(sum(income - spend) OVER (PARTITION BY account_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_net
FROM (SELECT account_id, month, count(*) AS rows,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS income,
    CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS spend
FROM ledger GROUP BY account_id, month)
