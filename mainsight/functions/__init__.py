"""Column expressions for cleaning and converting values. They use only Spark built-ins, so they run in the JVM."""
