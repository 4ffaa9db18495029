"""Readers and writers: landed tables, JSON dumps, per-ticker CSV, message topics and stores."""
