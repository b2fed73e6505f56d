-- @ledger
SELECT account_id, rank, strftime(date, '%Y-%m-%d') AS date, category, merchant,
    format('{:,}', CAST(round_even(spend, 0) AS BIGINT)) AS spend,
    format('{:.2f}', z_score) AS z_score
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY z_score DESC, date, file_id, line_no) AS INTEGER) AS rank
    FROM scored WHERE abs(z_score) > 2.0) WHERE rank <= 20
