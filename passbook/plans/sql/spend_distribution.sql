-- @ledger
SELECT file_id, line_no, account_id, category, spend, coalesce(abs(z_score) > 2.0, false) AS is_outlier FROM scored
