-- @ledger
, texts AS (
    SELECT *, ['NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing
    FROM ledger
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY date, file_id, line_no) AS position, file_id, line_no,
    strftime(date, '%d/%m/%Y') AS txn_date,
    narration || CASE WHEN list_contains(missing, narration) THEN ' ' ELSE '' END AS narration,
    ref_no || CASE WHEN list_contains(missing, ref_no) THEN ' ' ELSE '' END AS ref_no,
    coalesce(strftime(value_date, '%d/%m/%Y'), '') AS value_dt,
    CASE WHEN withdrawal = 0 THEN '' ELSE CAST(withdrawal AS VARCHAR) END AS withdrawal_amt,
    CASE WHEN deposit = 0 THEN '' ELSE CAST(deposit AS VARCHAR) END AS deposit_amt,
    CAST(closing_balance AS VARCHAR) AS closing_balance
FROM texts
