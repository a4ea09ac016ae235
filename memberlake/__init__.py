"""memberlake: a PySpark lakehouse for membership businesses such as gyms.

Raw sign-up, check-in, facility, retail and cancellation records land in a bronze
layer, are cleaned into silver tables and summarised into gold reports on
attendance, retention, revenue and churn.  Every transform is a plain function from
DataFrames to a DataFrame; jobs in :mod:`memberlake.jobs` wire them to storage.
"""

__all__ = ["config"]
