"""Column expressions shared by the operators. All of them are built-in Spark SQL functions, so they run
inside whole-stage code generation and never leave the JVM."""
