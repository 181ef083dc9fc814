SELECT client_id, concat(first_name, ' ', last_name) AS names, car_class
FROM rentals
JOIN people ON person_id = client_id AND people.kind = 'customer'
JOIN assets ON asset_id = vehicle_id AND assets.kind = 'vehicle'
JOIN lookups ON lookup_id = model_id AND lookups.kind = 'car_model'
GROUP BY client_id, first_name, last_name, car_class
QUALIFY count(car_class) = max(count(car_class)) OVER (PARTITION BY first_name, last_name)
ORDER BY names, car_class NULLS FIRST, client_id
