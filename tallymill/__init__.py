"""PySpark reports, data cleaning, statistics and linear models for raw tables, web pages and images.

``functions`` contains column expressions, ``operators`` contains schema-independent DataFrame transformations, and
``sources`` contains readers and writers. ``plans`` applies them to each domain's tables, and ``streaming``
updates some of those results incrementally as data arrives.
"""

__version__ = "0.1.0"
