"""Column expressions for parsing numbers, dates and cells and deriving labels. All run natively in the JVM."""
