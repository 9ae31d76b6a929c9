"""Ready-made jobs for the retail, app-store and public-health tables.

Each job module offers two layers: functions from DataFrames to a DataFrame, which take
parameters and know nothing about where tables live, and functions of
``(spark, location)`` named after the job, which load the raw tables from a location
and run the job over all of them.
"""
