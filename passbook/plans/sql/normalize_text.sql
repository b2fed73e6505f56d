-- @ledger
SELECT file_id, line_no, narration, ref_no FROM parsed
