WITH calls AS (
    SELECT DISTINCT
        seq,
        vehicle.asset_id AS vehicle_id,
        vehicle.site_id AS stored_office,
        office.asset_id AS target,
        office.parking_places,
        (SELECT count(*) FROM assets WHERE kind = 'vehicle' AND site_id = office.asset_id) AS parked
    FROM requests request
    LEFT JOIN assets vehicle ON vehicle.asset_id = request.asset_id AND vehicle.kind = 'vehicle'
    LEFT JOIN assets office ON office.asset_id = request.site_id AND office.kind = 'office'
    WHERE request.kind = 'move_vehicle'
),
checked AS (
    SELECT
        *,
        CASE
            WHEN vehicle_id IS NULL OR target IS NULL THEN 'invalid'
            WHEN seq > min(seq) OVER (PARTITION BY vehicle_id, target IS NULL) THEN 'repeat'
        END AS fault
    FROM calls
),
vetted AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN parked + row_number() OVER (PARTITION BY target, fault ORDER BY seq) > parking_places
                THEN 'Not enough room in this office!'
            ELSE 'accepted'
        END AS outcome
    FROM checked
)
SELECT
    seq,
    outcome,
    coalesce(max(target) FILTER (outcome = 'accepted') OVER (PARTITION BY vehicle_id), stored_office)
        AS final_office_id
FROM vetted
