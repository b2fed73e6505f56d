-- @ledger
SELECT account_id, count(*) FILTER (WHERE category = 'Uncategorized') AS uncategorized,
    count(*) AS total,
    CAST(count(*) FILTER (WHERE category = 'Uncategorized') AS DOUBLE) / count(*) AS share
FROM enriched GROUP BY account_id
