"""kestrel: PySpark jobs for ratings, text, vectors, tabular models and ticket quotas.

Every public function takes and returns Spark DataFrames (or Columns), so the
work is planned by Catalyst and runs on the cluster; only model-sized results
(centres, k-by-k matrices, metrics) ever reach the Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
