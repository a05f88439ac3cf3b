"""Column expressions for ledger business logic. All use built-in Spark functions and run in the JVM."""
