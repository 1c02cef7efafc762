"""Fraud and payment-integrity analytics on Spark.

`riskloom.plans` contains the jobs, which read a folder of tables and return a DataFrame. They are
composed of DataFrame transformations from `features`, `graph`, `decisions` and
`models`, which in turn use the skew-safe primitives in `operators`.
"""
