-- @ledger
SELECT account_id, month, category, spend,
    CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY account_id, month) AS DOUBLE) * 100 AS share_pct
FROM (SELECT account_id, month, category, CAST(sum(spend) AS DECIMAL(38,2)) AS spend FROM spend GROUP BY account_id, month, category)
