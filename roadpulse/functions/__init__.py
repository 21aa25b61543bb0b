"""Column expressions: time parsing, text rules, the phrase classifier,
place aliases and road extraction.  All run inside the JVM (no Python UDFs)."""
