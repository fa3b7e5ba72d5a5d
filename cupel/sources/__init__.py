"""File and log readers, and table storage."""
