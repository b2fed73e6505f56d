-- @ledger
SELECT file_id, account_id, len(missing) = 0 AS accepted, missing FROM validated
