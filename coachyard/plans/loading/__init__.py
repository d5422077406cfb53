"""Jobs that load, edit, archive and snapshot tables."""
