"""Reports on the shops that rent units in the station."""
