WITH placements AS (
    SELECT DISTINCT
        seq,
        name AS serial_number,
        quantity,
        (SELECT min(order_id) FROM repair_orders WHERE job_id = job.job_id AND issue_date IS NULL) AS draft_id
    FROM requests request
    JOIN repair_jobs job ON job.job_id = request.job_id AND job.status IS DISTINCT FROM 'Finished'
    WHERE kind = 'place_order' AND quantity > 0
),
deliveries AS (
    SELECT DISTINCT seq, order_id
    FROM requests
    WHERE kind = 'update_order' AND NOT old_row.delivered AND new_row.delivered
),
arrived AS (
    SELECT unnest(order_lines, recursive := true) FROM deliveries JOIN repair_orders USING (order_id)
    UNION ALL
    SELECT serial_number, quantity
    FROM placements
    JOIN deliveries ON order_id = draft_id AND deliveries.seq > placements.seq
),
spares AS (
    SELECT
        asset_id AS spare_id,
        (SELECT coalesce(sum(quantity), 0) FROM placements WHERE serial_number = code)::BIGINT AS placed,
        (SELECT coalesce(sum(quantity), 0) FROM arrived WHERE serial_number = code)::BIGINT AS received,
        stock_qty AS before
    FROM assets
    WHERE kind = 'spare'
)
SELECT spare_id, placed, received, before + received AS stock_qty FROM spares
