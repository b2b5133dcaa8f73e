"""User-facing jobs, grouped by domain.

Every public function here takes `(spark, data)` and returns a DataFrame. `data` is a landing
directory, or a `Lake` if the output tables should persist beyond the session. The `.sql` files next
to the jobs are DuckDB reference queries, which the tests compare the job results against.
"""
