"""Output sinks. Sinks never overwrite or delete existing data."""
