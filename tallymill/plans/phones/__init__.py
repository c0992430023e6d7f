"""Phone specifications: ingestion, cleaning, exploratory analysis and launch price modelling."""
