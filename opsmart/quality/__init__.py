"""Data quality checks that validate the lake's raw tables against each business's constraints."""
