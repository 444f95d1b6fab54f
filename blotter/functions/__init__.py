"""Column functions composed of built-in Spark expressions, so they run entirely in the JVM."""
