"""Reading feeds with declared schemas and writing managed tables."""
