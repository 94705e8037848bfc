"""sectorlens: sector valuation, momentum, dispersion and volatility analytics on Spark.

Every public function maps DataFrames to DataFrames.  The ``plans`` modules hold
the named jobs that read the stored market tables from a folder and return a
result DataFrame; ``operators``, ``functions`` and ``sources`` hold the reusable
building blocks those jobs are made of.
"""

__version__ = "0.1.0"
