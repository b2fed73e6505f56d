-- @ledger
SELECT file_id, line_no, withdrawal, deposit, closing_balance FROM parsed
