"""quillspark: customer, experiment, risk and monitoring analytics on Spark.

Every job takes and returns DataFrames. Generic operators live in
``quillspark.operators``; table readers in ``quillspark.sources``; column helpers
and statistical special functions in ``quillspark.functions``; the jobs over the
marketplace tables in ``quillspark.plans``; and micro-batch jobs in
``quillspark.streaming``.
"""

__version__ = "0.1.0"
