-- @ledger
SELECT account_id, category, spend,
    CAST(row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, category) AS INTEGER) AS rank
FROM (SELECT account_id, category, CAST(sum(spend) AS DECIMAL(38,2)) AS spend FROM spend GROUP BY account_id, category)
