"""Query, repair and rebuild SCD Type 2 histories."""
