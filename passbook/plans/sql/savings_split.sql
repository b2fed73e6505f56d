-- @ledger
SELECT account_id, month, income, consumption, investing,
    CAST(income - consumption - investing AS DECIMAL(38,2)) AS saved
FROM (SELECT account_id, month,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS income,
    CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0 AND category <> 'Income' AND category NOT IN ('Investments', 'Loan EMI')), 0) AS DECIMAL(38,2)) AS consumption,
    CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0 AND category <> 'Income' AND category IN ('Investments', 'Loan EMI')), 0) AS DECIMAL(38,2)) AS investing
    FROM enriched GROUP BY account_id, month)
