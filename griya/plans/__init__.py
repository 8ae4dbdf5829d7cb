"""Domain logic as DataFrame transformations, which `etl` chains into the daily pipeline."""
