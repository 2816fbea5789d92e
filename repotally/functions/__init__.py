"""Column expressions for payloads, URLs, strings and timestamps; all run in the JVM."""
