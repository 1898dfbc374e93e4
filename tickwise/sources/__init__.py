"""Readers, cleaners and writers of stored market data and feeds."""
