-- @ledger
SELECT t.file_id, v.account_id, count(*) FILTER (WHERE t.date IS NULL) AS dropped,
    count(t.date) AS kept
FROM tidy t JOIN validated v USING (file_id)
GROUP BY t.file_id, v.account_id
