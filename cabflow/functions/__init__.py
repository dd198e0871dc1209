"""Column expressions: grid geometry, trip-line parsing and encoding, and
time handling. All are built-in Spark expressions (no Python UDFs), so they
stay inside whole-stage code generation."""
