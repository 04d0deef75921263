"""Jobs and reports.  Every public job takes ``(spark, base)``, where ``base`` is the folder
holding the Parquet tables, and returns a DataFrame; the ``*_of`` functions take DataFrames."""
