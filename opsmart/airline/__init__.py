"""Airline domain: flights, tickets and customer bank accounts."""
