"""Column expressions: amounts, Extended JSON, text and amenities. All run inside the JVM."""
