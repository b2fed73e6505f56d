-- @ledger
SELECT * FROM scored WHERE abs(z_score) > 2.0
