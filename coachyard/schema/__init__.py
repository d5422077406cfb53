"""The station's data model: column types, schema classes and table definitions."""
