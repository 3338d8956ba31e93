"""DataFrame -> DataFrame jobs of the analytics library."""
