"""Named jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the stored tables as ``{name}.parquet``.  Every job reads
whole tables and lets Spark prune columns and push filters into the scans.
"""
