-- @ledger
, canonical AS (
    SELECT lower(category) AS k, min(category) AS canonical
    FROM (SELECT DISTINCT category FROM rules UNION SELECT 'Uncategorized') GROUP BY ALL
),
labels AS (
    SELECT i.*, c.canonical, l.labelled_at, l.label_id
    FROM category_labels l JOIN canonical c ON lower(trim(l.category, (SELECT w FROM ws))) = c.k
    JOIN ingested i USING (file_id, line_no)
)
SELECT e.account_id, e.file_id, e.line_no, e.date, e.month, e.narration, e.merchant, e.amount, e.category AS rule_category,
    coalesce(l.canonical, e.category) AS category, l.label_id
FROM enriched e LEFT JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, date, narration, ref_no, withdrawal, deposit, closing_balance, value_date
        ORDER BY labelled_at DESC, label_id DESC) AS pick FROM labels) l
  ON l.pick = 1 AND e.account_id = l.account_id AND e.date = l.date AND e.narration = l.narration AND e.ref_no = l.ref_no
 AND e.withdrawal = l.withdrawal AND e.deposit = l.deposit AND e.closing_balance = l.closing_balance
 AND e.value_date IS NOT DISTINCT FROM l.value_date
