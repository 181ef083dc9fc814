WITH entries AS (
    SELECT
        mechanic_id,
        concat(first_name, ' ', last_name) AS mechanic,
        spare.supplier_id,
        line.quantity AS pieces,
        sum(line.quantity) OVER (PARTITION BY mechanic_id) AS total
    FROM (SELECT job_id, unnest(order_lines) AS line FROM repair_orders)
    JOIN repair_jobs USING (job_id)
    JOIN people ON person_id = mechanic_id AND people.kind = 'mechanic'
    JOIN assets spare ON spare.code = line.serial_number AND spare.kind = 'spare'
)
SELECT
    mechanic_id,
    mechanic,
    name AS vendor,
    sum(pieces)::BIGINT AS quantity,
    concat(100 * sum(pieces) // nullif(total, 0), '%') AS preference
FROM entries
JOIN lookups ON lookup_id = supplier_id AND kind = 'vendor'
GROUP BY mechanic_id, mechanic, name, total
ORDER BY mechanic, quantity DESC NULLS LAST, vendor NULLS FIRST, mechanic_id
