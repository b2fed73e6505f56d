-- @ledger
SELECT * FROM spend
