-- @ledger
SELECT file_id, line_no, account_id, txn_date, narration, ref_no, value_dt, withdrawal_amt, deposit_amt, closing_balance FROM statement_text
