"""Column expressions for data cleaning. All run in the JVM and are independent of ANSI mode and session time zone."""
