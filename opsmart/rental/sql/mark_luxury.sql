SELECT lookup_id AS model_id, consumption, if(consumption > 20, 'Luxury', car_class) AS car_class
FROM lookups
WHERE kind = 'car_model'
