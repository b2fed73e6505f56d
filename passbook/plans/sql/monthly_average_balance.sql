-- @ledger
, calendar AS (
    SELECT account_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM ledger GROUP BY account_id
),
moved AS (
    SELECT account_id, date AS day, sum(amount) AS amount FROM ledger GROUP BY ALL
),
balances AS (
    SELECT c.account_id, c.day, coalesce(a.opening_balance, 0)
        + coalesce(sum(m.amount) OVER (PARTITION BY c.account_id ORDER BY c.day), 0) AS balance
    FROM calendar c LEFT JOIN moved m USING (account_id, day) LEFT JOIN accounts a USING (account_id)
)
SELECT account_id, strftime(day, '%Y-%m') AS month, CAST(count(*) AS INTEGER) AS days,
    CAST(sum(balance) AS DOUBLE) / count(*) AS average_balance, CAST(min(balance) AS DECIMAL(38,2)) AS lowest_balance
FROM balances GROUP BY ALL
