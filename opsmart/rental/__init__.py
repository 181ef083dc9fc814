"""Car rental business: offices, vehicles and rentals."""
