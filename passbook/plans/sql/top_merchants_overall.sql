-- @ledger
SELECT rank, merchant, total_spent, transactions, accounts FROM (
    SELECT merchant, CAST(sum(spend) AS DECIMAL(38,2)) AS total_spent, count(*) AS transactions,
        count(DISTINCT account_id) AS accounts,
        CAST(row_number() OVER (ORDER BY sum(spend) DESC, merchant) AS INTEGER) AS rank
    FROM spend GROUP BY merchant) WHERE rank <= 10
