"""Column builders shared by the operators; each returns a JVM-side ``Column``."""
