"""Daily demand forecasts for every store and product family, on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and fitted models,
``sources`` readers and writers, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.1.0"
