"""Column expressions that parse raw strings. They run in the JVM and never raise on bad values."""
