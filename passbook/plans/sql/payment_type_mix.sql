-- @ledger
SELECT account_id, CASE WHEN starts_with(narration, 'UPI-') AND ends_with(narration, 'Refund/Reversal') THEN 'REFUND'
         WHEN starts_with(narration, 'UPI-') THEN 'UPI'
         WHEN starts_with(narration, 'POS ') THEN 'POS'
         WHEN starts_with(narration, 'ECOM PUR/') THEN 'ECOM'
         WHEN starts_with(narration, 'NEFT CR-') THEN 'NEFT'
         WHEN starts_with(narration, 'ACH D-') THEN 'ACH'
         WHEN starts_with(narration, 'NWD-') THEN 'ATM'
         WHEN starts_with(narration, 'CHQ PAID') THEN 'CHEQUE'
         WHEN starts_with(narration, 'INT.PD:') THEN 'INTEREST'
         WHEN ends_with(narration, '+GST') THEN 'CHARGE'
         ELSE 'OTHER' END AS payment_type, count(*) AS rows,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS money_in,
    CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS money_out
FROM ledger GROUP BY ALL
