"""Make the package importable in Python workers.

Grouped pandas jobs pickle functions by module reference, so every executor's
Python worker must be able to import ``sectorlens``.  When it cannot already,
the package is zipped once per SparkContext and added with ``addPyFile``,
which distributes it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out_dir = tempfile.mkdtemp(prefix="sectorlens-pyfiles-")
    path = os.path.join(out_dir, "sectorlens.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(root, name)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(path)
    _SHIPPED.add(app)
