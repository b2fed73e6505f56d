-- @ledger
, canonical AS (
    SELECT lower(category) AS k, min(category) AS canonical
    FROM (SELECT DISTINCT category FROM rules UNION SELECT 'Uncategorized')
    GROUP BY lower(category)
)
SELECT file_id, line_no, canonical AS category, labelled_at, label_id FROM (
    SELECT l.file_id, l.line_no, c.canonical, l.labelled_at, l.label_id,
        row_number() OVER (PARTITION BY l.file_id, l.line_no ORDER BY l.labelled_at DESC, l.label_id DESC) AS r
    FROM category_labels l JOIN canonical c ON lower(trim(l.category, (SELECT w FROM ws))) = c.k)
WHERE r = 1
