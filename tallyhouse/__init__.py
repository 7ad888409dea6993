"""A real-time e-commerce data warehouse that builds clean tables from app logs and CDC events.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` restartable streaming jobs, ``plans`` batch jobs and reports, and
``models`` the models trained on warehouse tables.
"""

__version__ = "0.1.0"
