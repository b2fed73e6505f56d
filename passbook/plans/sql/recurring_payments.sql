-- @ledger
, dates AS (
    SELECT DISTINCT account_id, merchant, category, spend AS amount, date FROM spend
),
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY account_id, merchant, category, amount ORDER BY date) AS gap FROM dates
)
SELECT account_id, merchant, category, amount, count(*) AS payments, min(date) AS first_date, max(date) AS last_date,
    CAST(quantile_disc(gap, 0.5) AS INTEGER) AS cadence_days, CAST(max(date) + INTERVAL 1 MONTH AS DATE) AS next_expected
FROM gaps GROUP BY account_id, merchant, category, amount
HAVING count(*) >= 3 AND count(*) FILTER (WHERE gap BETWEEN 25 AND 35) >= 0.75 * count(gap)
