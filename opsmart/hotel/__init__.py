"""Hotel chain jobs for rooms, trips and customer accounts."""
