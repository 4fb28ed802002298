"""Statistical models fitted to spend, bookings and sessions."""
