WITH vetted AS (
    SELECT DISTINCT
        seq,
        request.job_id,
        name AS serial_number,
        quantity,
        CASE
            WHEN quantity IS NULL OR quantity <= 0 THEN 'Part quantity must be more than zero!'
            WHEN job.job_id IS NULL THEN 'Job not found!'
            WHEN job.status = 'Finished' THEN 'This job is not active!'
            WHEN name IN (SELECT code FROM assets WHERE kind = 'spare') THEN 'accepted'
            ELSE 'Part not found'
        END AS outcome
    FROM requests request
    LEFT JOIN repair_jobs job ON job.job_id = request.job_id
    WHERE kind = 'place_order'
),
drafts AS (
    SELECT job_id, min(order_id) AS order_id FROM repair_orders WHERE issue_date IS NULL GROUP BY job_id
),
opened AS (
    SELECT job_id, (SELECT coalesce(max(order_id), 0) FROM repair_orders) + row_number() OVER (ORDER BY min(seq))
    FROM vetted
    ANTI JOIN drafts USING (job_id)
    WHERE outcome = 'accepted'
    GROUP BY job_id
),
lines AS (
    SELECT order_id, serial_number, sum(quantity) AS before
    FROM (SELECT order_id, unnest(order_lines, recursive := true) FROM repair_orders)
    GROUP BY ALL
),
placed AS (
    SELECT
        seq,
        order_id,
        coalesce(before, 0) + sum(quantity) OVER (PARTITION BY order_id, serial_number ORDER BY seq) AS total
    FROM vetted
    JOIN (FROM drafts UNION ALL FROM opened) USING (job_id)
    LEFT JOIN lines USING (order_id, serial_number)
    WHERE outcome = 'accepted'
)
SELECT seq, outcome, order_id, total::BIGINT AS line_quantity FROM vetted LEFT JOIN placed USING (seq)
