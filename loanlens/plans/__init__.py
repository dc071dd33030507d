"""End-to-end jobs and named queries.

Every public function here takes `(spark, base_dir)`, reads the loan tables
stored under `base_dir`, and returns a DataFrame.  Jobs that write tables put
them below a fresh folder of the cluster's shared checkpoint folder and
return what they wrote, read back.
"""
