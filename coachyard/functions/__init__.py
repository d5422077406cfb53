"""Column expressions for the station's timestamps, monetary amounts and statuses."""
