SELECT
    report_id,
    max(seq) AS last_seq,
    coalesce(
        CASE WHEN bool_or(old_row.close_date IS NULL AND new_row.close_date IS NOT NULL) THEN
            (SELECT min(lookup_id) FROM lookups WHERE kind = 'status' AND name = 'completed')
        END,
        issue.status_id
    ) AS status_id,
    last(new_row.close_date ORDER BY seq) AS close_date
FROM requests
JOIN issue_reports issue USING (report_id)
WHERE kind = 'update_report'
GROUP BY report_id, issue.status_id
