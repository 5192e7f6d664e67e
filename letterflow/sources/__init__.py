"""Readers: declared-schema table reads, JDBC sources and parameterised queries."""
