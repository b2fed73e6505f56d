-- @ledger
SELECT s.account_id, strftime(m, '%Y-%m') AS month
FROM (SELECT account_id, min(CAST(month || '-01' AS DATE)) AS lo, max(CAST(month || '-01' AS DATE)) AS hi
      FROM ledger GROUP BY account_id) s,
     LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS m) g
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.account_id = s.account_id AND l.month = strftime(g.m, '%Y-%m'))
