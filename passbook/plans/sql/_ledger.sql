-- The landed tables turned into the ledger, its categories and merchants and
-- the spend rows, as a chain of common table expressions. Each query file
-- puts this chain where it says "-- @ledger" and selects from it.
WITH
ws AS (
    -- Unicode whitespace (Python's str.isspace set)
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
        || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
        || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
        || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
        || chr(8287) || chr(12288) AS w
),
distinct_lines AS (
    SELECT DISTINCT file_id, line_no, account_id, txn_date, narration, ref_no, value_dt,
        withdrawal_amt, deposit_amt, closing_balance
    FROM statement_lines
),
statement_text AS (
    SELECT file_id, line_no, account_id,
        CASE WHEN txn_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE txn_date END AS txn_date,
        CASE WHEN narration IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE narration END AS narration,
        CASE WHEN ref_no IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ref_no END AS ref_no,
        CASE WHEN value_dt IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE value_dt END AS value_dt,
        CASE WHEN withdrawal_amt IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE withdrawal_amt END AS withdrawal_amt,
        CASE WHEN deposit_amt IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE deposit_amt END AS deposit_amt,
        CASE WHEN closing_balance IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE closing_balance END AS closing_balance
    FROM distinct_lines
),
stripped AS (
    SELECT file_id, line_no, account_id,
        trim(txn_date, (SELECT w FROM ws)) AS d_txt,
        trim(value_dt, (SELECT w FROM ws)) AS v_txt,
        trim(replace(withdrawal_amt, ',', ''), (SELECT w FROM ws)) AS w_txt,
        trim(replace(deposit_amt, ',', ''), (SELECT w FROM ws)) AS p_txt,
        trim(replace(closing_balance, ',', ''), (SELECT w FROM ws)) AS b_txt,
        trim(coalesce(narration, ''), (SELECT w FROM ws)) AS narration,
        trim(coalesce(ref_no, ''), (SELECT w FROM ws)) AS ref_no,
        coalesce(trim(closing_balance, (SELECT w FROM ws)) <> '', false) AS balance_printed
    FROM statement_text
),
parsed AS (
    SELECT file_id, line_no, account_id, narration, ref_no, balance_printed,
        CASE WHEN regexp_full_match(d_txt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(d_txt, '/', 3) <> '0000'
             THEN CAST(try_strptime(d_txt, '%d/%m/%Y') AS DATE) END AS date,
        CASE WHEN regexp_full_match(v_txt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(v_txt, '/', 3) <> '0000'
             THEN CAST(try_strptime(v_txt, '%d/%m/%Y') AS DATE) END AS value_date,
        CAST(CASE WHEN regexp_full_match(w_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN coalesce(TRY_CAST(w_txt AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS withdrawal,
        CAST(CASE WHEN regexp_full_match(p_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN coalesce(TRY_CAST(p_txt AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS deposit,
        CAST(CASE WHEN regexp_full_match(b_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN coalesce(TRY_CAST(b_txt AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS closing_balance
    FROM stripped
),
file_header AS (
    SELECT file_id, account_id,
        list_transform(coalesce(header, []::VARCHAR[]),
            lambda x, i: CASE WHEN i = 1 AND starts_with(x, chr(65279)) THEN substr(x, 2) ELSE x END) AS h
    FROM statement_files
),
validated AS (
    SELECT file_id, account_id,
        list_sort(list_filter([
            CASE WHEN list_contains(h, 'Date') OR list_contains(h, 'date') THEN NULL ELSE 'date' END,
            CASE WHEN list_contains(h, 'Narration') OR list_contains(h, 'narration') THEN NULL ELSE 'narration' END,
            CASE WHEN list_contains(h, 'Chq./Ref.No.') OR list_contains(h, 'ref_no') THEN NULL ELSE 'ref_no' END,
            CASE WHEN list_contains(h, 'Value Dt') OR list_contains(h, 'value_date') THEN NULL ELSE 'value_date' END,
            CASE WHEN list_contains(h, 'Withdrawal Amt.') OR list_contains(h, 'withdrawal') THEN NULL ELSE 'withdrawal' END,
            CASE WHEN list_contains(h, 'Deposit Amt.') OR list_contains(h, 'deposit') THEN NULL ELSE 'deposit' END,
            CASE WHEN list_contains(h, 'Closing Balance') OR list_contains(h, 'closing_balance') THEN NULL ELSE 'closing_balance' END
        ], lambda x: x IS NOT NULL)) AS missing
    FROM file_header
),
accepted AS (
    SELECT file_id FROM validated WHERE len(missing) = 0
),
tidy AS (
    SELECT p.account_id, p.file_id, p.line_no, p.date, strftime(p.date, '%Y-%m') AS month,
        p.narration, p.ref_no, p.withdrawal, p.deposit,
        CAST(p.deposit - p.withdrawal AS DECIMAL(19,2)) AS amount,
        CASE WHEN p.deposit - p.withdrawal >= 0 THEN 'credit' ELSE 'debit' END AS direction,
        p.closing_balance, p.value_date, p.balance_printed
    FROM parsed p
    WHERE p.file_id IN (SELECT file_id FROM accepted)
),
ingested AS (
    SELECT * FROM tidy WHERE date IS NOT NULL
),
per_file AS (
    SELECT account_id, date, narration, ref_no, withdrawal, deposit, closing_balance, value_date,
        file_id, count(*) AS n
    FROM ingested
    GROUP BY ALL
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_id, date, narration, ref_no, withdrawal, deposit, closing_balance, value_date
            ORDER BY n DESC, file_id) AS pick
        FROM per_file)
    WHERE pick = 1
),
ledger_rows AS (
    SELECT i.*
    FROM ingested i
    JOIN winners w
      ON i.account_id = w.account_id AND i.date = w.date AND i.narration = w.narration
     AND i.ref_no = w.ref_no AND i.withdrawal = w.withdrawal AND i.deposit = w.deposit
     AND i.closing_balance = w.closing_balance AND i.value_date IS NOT DISTINCT FROM w.value_date
     AND i.file_id = w.file_id
),
ledger AS (
    SELECT account_id, file_id, line_no, date, month, narration, ref_no, withdrawal, deposit,
        amount, direction, closing_balance, value_date
    FROM ledger_rows
),
rules AS (
    SELECT DISTINCT rule_no, category, keyword FROM category_rules
),
rule_hit AS (
    SELECT l.file_id, l.line_no, arg_min(r.category, r.rule_no) AS category
    FROM ledger l JOIN rules r ON l.narration <> '' AND contains(upper(l.narration), r.keyword)
    GROUP BY l.file_id, l.line_no
),
merchant_parts AS (
    SELECT file_id, line_no,
        CASE
            WHEN regexp_matches(narration, '^POS\s+\S+\s+(.+?)\s+(NEW DELHI|GURGAON|NOIDA|BENGALURU|MUMBAI)$')
                THEN trim(regexp_extract(narration, '^POS\s+\S+\s+(.+?)\s+(NEW DELHI|GURGAON|NOIDA|BENGALURU|MUMBAI)$', 1), (SELECT w FROM ws))
            WHEN regexp_matches(narration, '^UPI-([^-]+)-')
                THEN trim(regexp_extract(narration, '^UPI-([^-]+)-', 1), (SELECT w FROM ws))
            WHEN starts_with(narration, 'ACH D-')
                THEN trim(split_part(narration, '-', 2), (SELECT w FROM ws))
            WHEN starts_with(narration, 'CHQ PAID') AND contains(narration, '-')
                THEN trim(string_split(narration, '-')[-1], (SELECT w FROM ws))
        END AS extracted,
        CASE
            WHEN starts_with(narration, 'NWD-') THEN 'ATM Withdrawal'
            WHEN starts_with(narration, 'CHQ PAID') THEN 'Cheque Payment'
            ELSE 'Other'
        END AS fixed
    FROM ledger
),
merchants AS (
    SELECT file_id, line_no,
        CASE WHEN extracted IS NOT NULL
             THEN array_to_string(list_transform(regexp_extract_all(lower(extracted), '\pL+|\PL+'),
                      lambda part: upper(substr(part, 1, 1)) || substr(part, 2)), '')
             ELSE fixed END AS merchant
    FROM merchant_parts
),
enriched AS (
    SELECT l.*, coalesce(h.category, 'Uncategorized') AS category, m.merchant
    FROM ledger l
    LEFT JOIN rule_hit h USING (file_id, line_no)
    JOIN merchants m USING (file_id, line_no)
),
spend AS (
    SELECT account_id, file_id, line_no, date, month, narration, category, merchant,
        CAST(-amount AS DECIMAL(19,2)) AS spend
    FROM enriched
    WHERE amount < 0 AND category <> 'Income'
),
category_stats AS (
    SELECT account_id, category, count(*) AS rows, avg(CAST(spend AS DOUBLE)) AS cat_mean,
        stddev_samp(CAST(spend AS DOUBLE)) AS cat_std
    FROM spend GROUP BY account_id, category
),
scored AS (
    SELECT s.account_id, s.file_id, s.line_no, s.date, s.narration, s.category, s.merchant,
        s.spend, c.cat_mean, c.cat_std,
        CASE WHEN c.cat_std <> 0 THEN (CAST(s.spend AS DOUBLE) - c.cat_mean) / c.cat_std END AS z_score
    FROM spend s JOIN category_stats c USING (account_id, category)
)
