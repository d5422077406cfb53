"""Reports on staff shifts, reporting lines and leave."""
