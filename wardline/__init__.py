"""wardline: a Spark-native healthcare operations warehouse.

Batch extracts of admissions and hospital capacity, a lake of device
vitals and the raw vitals message topics are cleaned into silver tables,
modelled into a gold star schema, checked, and summarised by reports.
Everything is expressed with Spark DataFrames and built-in functions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
