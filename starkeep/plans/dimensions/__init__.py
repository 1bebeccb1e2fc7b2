"""SCD Type 1 and Type 2 loads, failure recovery scenarios, and dimension views."""
