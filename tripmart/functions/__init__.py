"""Column expressions using only Spark built-ins, independent of session time zone and ANSI mode."""
