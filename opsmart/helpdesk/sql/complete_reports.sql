WITH last_calls AS (
    SELECT
        seq,
        report_id,
        new_row,
        bool_or(old_row.close_date IS NULL AND new_row.close_date IS NOT NULL) OVER report AS closed
    FROM requests
    WHERE kind = 'update_report'
    WINDOW report AS (PARTITION BY report_id)
    QUALIFY row_number() OVER (report ORDER BY seq DESC) = 1
)
SELECT
    report_id,
    coalesce(
        if(closed, (SELECT min(lookup_id) FROM lookups WHERE kind = 'status' AND name = 'completed'), NULL),
        status_id
    ) AS status_id,
    if(seq IS NULL, close_date, new_row.close_date) AS close_date
FROM issue_reports
LEFT JOIN last_calls USING (report_id)
