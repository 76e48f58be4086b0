-- The tables of each office's two workbooks for May 2026, with their sizes.
-- uses: plan_office_constraints, plan_daily_targets
WITH sizes AS (
    SELECT regional_office, 1::BIGINT AS "constraints", facility_rows AS facilities, facility_rows AS priority,
        (SELECT count(*) FROM plan_daily_targets t WHERE t.regional_office = c.regional_office) AS daily_targets,
        (SELECT count(*) FROM date_master WHERE year_no = 2026 AND month_no = 5) AS dates
    FROM plan_office_constraints c
)
SELECT regional_office, workbook, table_name, regional_office || '_' || title || '_202605' AS file_label, row_count
FROM (
    UNPIVOT (FROM sizes WHERE least(facilities, daily_targets, dates) > 0)
    ON * EXCLUDE (regional_office) INTO NAME table_name VALUE row_count
)
JOIN (VALUES ('input', 'AI入力シート'), ('output', 'AI出力貼付シート')) workbooks(workbook, title)
    ON workbook = 'output' OR table_name <> 'priority'
