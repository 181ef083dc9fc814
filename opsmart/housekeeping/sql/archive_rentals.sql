SELECT *, year(collection_date)::INTEGER AS year FROM rentals
