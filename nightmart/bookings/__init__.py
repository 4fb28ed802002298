"""Analyses of bookings by channel and by service."""
