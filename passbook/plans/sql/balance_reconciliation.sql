-- @ledger
SELECT account_id, file_id, line_no, date, reported, expected, CAST(reported - expected AS DECIMAL(38,2)) AS difference
FROM (
    SELECT account_id, file_id, line_no, date, closing_balance AS reported,
        CAST(coalesce(last_value(CASE WHEN balance_printed THEN closing_balance - cum END IGNORE NULLS) OVER (
                 PARTITION BY account_id ORDER BY date, file_id, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             opening) + cum AS DECIMAL(38,2)) AS expected,
        balance_printed
    FROM (SELECT r.*, coalesce(a.opening_balance, 0) AS opening,
            sum(r.amount) OVER (PARTITION BY r.account_id ORDER BY r.date, r.file_id, r.line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
          FROM ledger_rows r LEFT JOIN accounts a USING (account_id))
)
WHERE balance_printed AND reported <> expected
