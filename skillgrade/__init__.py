"""Score skills assessments with PySpark.

Capability and behaviour ratings are read from staging tables or spreadsheets. Each person gets
a domain level and an overall level from 0 to 5, published as fact tables or result workbooks.
"""

__version__ = "0.1.0"
