"""DataFrame -> DataFrame operators: preparation, reports, cleaning, generation."""
