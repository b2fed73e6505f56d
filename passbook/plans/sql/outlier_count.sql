-- @ledger
SELECT account_id, count(*) FILTER (WHERE abs(z_score) > 2.0) AS outliers FROM scored GROUP BY account_id
