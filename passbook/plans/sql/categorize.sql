-- @ledger
SELECT file_id, line_no, category FROM enriched
