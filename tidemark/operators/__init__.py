"""DataFrame -> DataFrame operators that work on tables and streams alike."""
