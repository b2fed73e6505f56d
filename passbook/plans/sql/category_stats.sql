-- @ledger
SELECT * FROM category_stats
