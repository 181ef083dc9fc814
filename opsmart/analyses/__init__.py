"""Ad hoc data lake queries outside the published reports, grouped by query type."""
