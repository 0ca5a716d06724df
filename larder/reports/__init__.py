"""Business reports built on the marts and the fact table."""
