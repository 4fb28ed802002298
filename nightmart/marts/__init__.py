"""The four reporting marts and their shared client calendar."""
