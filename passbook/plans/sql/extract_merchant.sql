-- @ledger
SELECT file_id, line_no, merchant FROM enriched
