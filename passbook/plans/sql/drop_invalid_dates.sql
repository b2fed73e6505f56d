-- @ledger
SELECT file_id, line_no, date FROM ingested
