"""DataFrame operators that Spark lacks, designed so that a hot key cannot overload a task."""
