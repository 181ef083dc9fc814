"""Bakery domain: products, ingredients, distributors and customer feedback."""
