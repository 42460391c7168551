"""Tables that are updated incrementally by batch or streaming jobs."""
