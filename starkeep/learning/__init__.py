"""Models trained on warehouse data and scored in Spark. All produce reproducible results."""
