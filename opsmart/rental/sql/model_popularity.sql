SELECT car.manufacturer, car.name AS model, count(rental_id) AS times_ordered
FROM lookups car
LEFT JOIN assets vehicle ON vehicle.model_id = car.lookup_id AND vehicle.kind = 'vehicle'
LEFT JOIN rentals ON vehicle_id = vehicle.asset_id
WHERE car.kind = 'car_model'
GROUP BY ALL
ORDER BY times_ordered DESC, manufacturer DESC NULLS LAST, model NULLS FIRST
