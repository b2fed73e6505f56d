-- @ledger
, canonical AS (
    SELECT lower(category) AS k, min(category) AS canonical
    FROM (SELECT DISTINCT category FROM rules UNION SELECT 'Uncategorized') GROUP BY ALL
),
labels AS (
    SELECT l.file_id, l.line_no, arg_max(c.canonical, (l.labelled_at, l.label_id)) AS label
    FROM category_labels l JOIN canonical c ON lower(trim(l.category, (SELECT w FROM ws))) = c.k GROUP BY ALL
),
judged AS (
    SELECT file_id, line_no, label, i.narration, coalesce((
        SELECT arg_min(r.category, r.rule_no) FROM rules r
        WHERE i.narration <> '' AND contains(upper(i.narration), r.keyword)), 'Uncategorized') AS ruled
    FROM labels JOIN ingested i USING (file_id, line_no)
),
words AS (
    SELECT DISTINCT file_id, line_no, label, ruled, unnest(regexp_extract_all(upper(narration), '[\pL\pM]+')) AS word FROM judged
),
votes AS (
    SELECT word, label, row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, label) AS place FROM words GROUP BY word, label
)
SELECT w.word, v.label AS category, count(*) AS lines,
    count(*) FILTER (WHERE w.label = v.label AND w.ruled <> w.label) AS gained,
    count(*) FILTER (WHERE w.label <> v.label AND w.ruled = w.label) AS lost
FROM words w JOIN votes v ON w.word = v.word AND v.place = 1
GROUP BY w.word, v.label HAVING gained > lost
