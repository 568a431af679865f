"""Column expressions that use only Spark built-ins, so all per-row work stays in the JVM."""
