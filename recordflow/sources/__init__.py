"""Readers: the school tables with explicit schemas and raw text deliveries."""
