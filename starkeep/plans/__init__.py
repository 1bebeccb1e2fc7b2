"""Prebuilt jobs and reports for the retail warehouse, each a function of `(spark, data_dir)`.

`data_dir` is a read-only directory of Parquet tables or a published warehouse. A plan that loads
or modifies tables writes to the warehouse at its `location` and returns results read back from it.
Rerunning with the same location resumes where the plan stopped. Without a location, the plan
creates a new warehouse in the shared directory.

A `.sql` file next to a plan defines the same result in plain SQL.
"""
