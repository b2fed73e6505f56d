-- @ledger
, hits AS (
    SELECT l.file_id, l.line_no, r.rule_no, r.keyword,
        min(r.rule_no) OVER (PARTITION BY l.file_id, l.line_no) AS first_rule,
        count(*) OVER (PARTITION BY l.file_id, l.line_no, r.rule_no) AS keywords
    FROM ledger l JOIN rules r ON l.narration <> '' AND contains(upper(l.narration), r.keyword)
)
SELECT r.rule_no, r.category, r.keyword, count(h.file_id) AS matched,
    count(*) FILTER (WHERE h.rule_no = h.first_rule) AS decided,
    count(*) FILTER (WHERE h.rule_no = h.first_rule AND h.keywords = 1) AS needed
FROM rules r LEFT JOIN hits h ON h.rule_no = r.rule_no AND h.keyword = r.keyword
GROUP BY ALL
