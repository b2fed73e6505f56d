-- @ledger
SELECT file_id, line_no, direction FROM ledger
