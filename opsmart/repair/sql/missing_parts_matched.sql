WITH needs AS (
    SELECT job_id, unnest(spares_needed, recursive := true) FROM repair_jobs WHERE status <> 'Finished'
),
lines AS (
    SELECT *
    FROM (SELECT job_id, unnest(order_lines, recursive := true) FROM repair_orders)
    SEMI JOIN needs USING (job_id, serial_number)
),
spares AS (
    SELECT
        asset_id AS spare_id,
        description,
        (SELECT coalesce(sum(quantity), 0) FROM needs WHERE serial_number = code)::BIGINT AS required,
        stock_qty AS in_stock,
        (SELECT coalesce(sum(quantity), 0) FROM lines WHERE serial_number = code)::BIGINT AS ordered
    FROM assets
    WHERE kind = 'spare' AND code IN (SELECT serial_number FROM needs)
)
SELECT * FROM spares WHERE required > in_stock + ordered
ORDER BY spare_id
