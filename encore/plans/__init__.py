"""Jobs and named queries built from the operators.

Each job reads the raw tables from a data folder, writes its outputs below an
output folder and returns the tables it wrote.  The named queries in
:mod:`encore.plans.queries` take ``(spark, data_dir)`` and return one DataFrame.
"""
