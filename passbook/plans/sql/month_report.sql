-- @ledger
SELECT account_id, category, spend,
    CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY account_id) AS DOUBLE) * 100 AS share_pct
FROM (SELECT account_id, category, CAST(sum(spend) AS DECIMAL(38,2)) AS spend FROM spend
      WHERE month = (SELECT max(month) FROM spend) GROUP BY account_id, category)
