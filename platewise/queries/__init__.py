"""Built-in queries and jobs over a data directory. Each is a function that takes `(spark, data_dir)`.

`data_dir` holds the input tables as `<name>.parquet`. Queries that persist output write it to a new
warehouse in shared scratch space and return the stored rows. To write results to your own warehouse,
call the job in `platewise.plans` or `platewise.streaming`, or use the CLI.
"""

from datetime import datetime

# Default as-of timestamp for time-dependent queries, fixed so that results are reproducible.
AS_OF = datetime(2024, 7, 1)
