WITH named AS (
    SELECT
        kind,
        lookup_id AS id,
        if(lookup_id = min(lookup_id) OVER (PARTITION BY kind, name), 'loaded', 'unique') AS outcome
    FROM lookups
    WHERE kind IN ('appliance', 'vendor')
),
spares AS (
    SELECT
        asset_id AS id,
        code,
        CASE
            WHEN price <= 0 OR stock_qty < 0 THEN 'check'
            WHEN supplier_id IS NULL OR vendor.outcome = 'loaded' THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM assets
    LEFT JOIN named vendor ON vendor.id = supplier_id AND vendor.kind = 'vendor'
    WHERE assets.kind = 'spare'
),
jobs AS (
    SELECT
        'job' AS entity,
        job_id AS id,
        spares_needed AS entries,
        CASE
            WHEN status NOT IN ('Pending', 'In Progress', 'Finished') THEN 'check'
            WHEN (model_id IS NULL OR appliance.outcome = 'loaded')
                AND (client_id IS NULL OR client_id IN (SELECT person_id FROM people WHERE kind = 'customer'))
                AND (mechanic_id IS NULL OR mechanic_id IN (SELECT person_id FROM people WHERE kind = 'mechanic'))
                THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM repair_jobs
    LEFT JOIN named appliance ON appliance.id = model_id AND appliance.kind = 'appliance'
),
owners AS (
    FROM jobs
    UNION ALL
    SELECT 'order', order_id, order_lines, if(job_id IS NULL OR outcome = 'loaded', 'loaded', 'foreign_key')
    FROM repair_orders
    LEFT JOIN jobs ON id = job_id
),
lines AS (
    SELECT entity, listed.id, count(DISTINCT spares.id) AS loaded
    FROM (SELECT entity, id, unnest(entries, recursive := true) FROM owners) listed
    JOIN spares ON code = serial_number AND outcome = 'loaded'
    WHERE quantity IS NULL OR quantity > 0
    GROUP BY ALL
)
SELECT entity, id AS row_id, outcome, if(outcome = 'loaded', coalesce(loaded, 0), NULL) AS lines_loaded
FROM owners LEFT JOIN lines USING (entity, id)
UNION ALL SELECT kind, person_id, 'loaded', NULL FROM people WHERE kind IN ('customer', 'mechanic')
UNION ALL SELECT kind, id, outcome, NULL FROM named
UNION ALL SELECT 'spare', id, outcome, NULL FROM spares
