-- @ledger
SELECT account_id, rank, merchant, total_spent, transactions FROM (
    SELECT account_id, merchant, CAST(sum(spend) AS DECIMAL(38,2)) AS total_spent, count(*) AS transactions,
        CAST(row_number() OVER (PARTITION BY account_id ORDER BY sum(spend) DESC, merchant) AS INTEGER) AS rank
    FROM spend GROUP BY account_id, merchant) WHERE rank <= 10
