-- @ledger
, summary AS (
    SELECT account_id, months_covered, transaction_count, total_income, total_spend,
        CAST(total_income - total_spend AS DECIMAL(38,2)) AS net_savings,
        CASE WHEN total_income <> 0 THEN CAST(total_income - total_spend AS DOUBLE) / CAST(total_income AS DOUBLE) * 100 ELSE 0.0 END AS savings_rate_pct,
        CASE WHEN months_covered <> 0 THEN CAST(total_spend AS DOUBLE) / months_covered ELSE 0.0 END AS avg_monthly_spend
    FROM (SELECT account_id, count(DISTINCT month) AS months_covered, count(*) AS transaction_count,
            CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS total_income,
            CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS total_spend
          FROM ledger GROUP BY account_id)
),
summary_long AS (
    SELECT account_id, 'summary' AS section, name, CAST(NULL AS INTEGER) AS rank, value FROM (
        SELECT account_id, 'months_covered' AS name, CAST(months_covered AS DOUBLE) AS value FROM summary
        UNION ALL SELECT account_id, 'transaction_count', CAST(transaction_count AS DOUBLE) FROM summary
        UNION ALL SELECT account_id, 'total_income', CAST(total_income AS DOUBLE) FROM summary
        UNION ALL SELECT account_id, 'total_spend', CAST(total_spend AS DOUBLE) FROM summary
        UNION ALL SELECT account_id, 'net_savings', CAST(net_savings AS DOUBLE) FROM summary
        UNION ALL SELECT account_id, 'savings_rate_pct', savings_rate_pct FROM summary
        UNION ALL SELECT account_id, 'avg_monthly_spend', avg_monthly_spend FROM summary)
),
merchant_long AS (
    SELECT account_id, 'merchant' AS section, merchant AS name, rank, CAST(total_spent AS DOUBLE) AS value FROM (
        SELECT account_id, merchant, CAST(sum(spend) AS DECIMAL(38,2)) AS total_spent,
            CAST(row_number() OVER (PARTITION BY account_id ORDER BY sum(spend) DESC, merchant) AS INTEGER) AS rank
        FROM spend GROUP BY account_id, merchant) WHERE rank <= 10
)
SELECT * FROM summary_long
UNION ALL SELECT * FROM merchant_long
UNION ALL SELECT account_id, 'outliers', 'count', CAST(NULL AS INTEGER),
    CAST(count(*) FILTER (WHERE abs(z_score) > 2.0) AS DOUBLE) FROM scored GROUP BY account_id
