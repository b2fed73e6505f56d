-- @ledger
SELECT account_id, months_covered, transaction_count, total_income, total_spend,
    CAST(total_income - total_spend AS DECIMAL(38,2)) AS net_savings,
    CASE WHEN total_income <> 0 THEN CAST(total_income - total_spend AS DOUBLE) / CAST(total_income AS DOUBLE) * 100 ELSE 0.0 END AS savings_rate_pct,
    CASE WHEN months_covered <> 0 THEN CAST(total_spend AS DOUBLE) / months_covered ELSE 0.0 END AS avg_monthly_spend FROM (SELECT account_id, count(DISTINCT month) AS months_covered, count(*) AS transaction_count,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS total_income,
    CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS total_spend FROM ledger GROUP BY account_id)
