WITH parties AS (
    SELECT trip_id, count(DISTINCT person_id) AS travellers
    FROM (SELECT trip_id, unnest(guests) AS guest FROM trips)
    JOIN people ON email = guest.email AND kind = 'customer'
    GROUP BY trip_id
),
switches AS (
    SELECT trip_id, seq, request.asset_id AS wanted
    FROM requests request
    JOIN trips USING (trip_id)
    LEFT JOIN parties USING (trip_id)
    LEFT JOIN assets booked ON booked.asset_id = trips.room_id AND booked.kind = 'room'
    LEFT JOIN assets target ON target.asset_id = request.asset_id AND target.kind = 'room'
    WHERE request.kind = 'switch_room'
        AND request.asset_id IS NOT DISTINCT FROM target.asset_id
        AND (booked.site_id <> target.site_id OR travellers > target.beds) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY seq DESC) = 1
),
bookings AS (
    SELECT 'before' AS moment, room_id FROM trips WHERE cancel_date IS NULL
    UNION ALL
    SELECT 'after', if(seq IS NULL, room_id, wanted)
    FROM trips
    LEFT JOIN switches USING (trip_id)
    ANTI JOIN (SELECT trip_id FROM requests WHERE kind = 'delete_trip') USING (trip_id)
    WHERE cancel_date IS NULL
),
priced AS (
    SELECT hotel.asset_id AS hotel_id, moment, coalesce(hotel.base_rate, 0) + room.price AS revenue
    FROM assets hotel
    LEFT JOIN assets room ON room.site_id = hotel.asset_id AND room.kind = 'room'
    LEFT JOIN bookings ON room_id = room.asset_id
    WHERE hotel.kind = 'hotel'
)
SELECT
    hotel_id,
    count(*) FILTER (moment = 'before') AS trips_before,
    count(*) FILTER (moment = 'after') AS trips_after,
    coalesce(sum(revenue) FILTER (moment = 'before'), 0)::DECIMAL(38, 2) AS revenue_before,
    coalesce(sum(revenue) FILTER (moment = 'after'), 0)::DECIMAL(38, 2) AS revenue_after
FROM priced
GROUP BY hotel_id
