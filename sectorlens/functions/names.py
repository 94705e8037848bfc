"""Sector-name normalisation shared by the valuation and price panels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_sector_name(name: Column) -> Column:
    """Map a raw valuation index or ETF label to its sector name.

    Strip Unicode white space; drop a leading ``KODEX`` and then a leading
    ``KRX``, each only when white space follows; delete all remaining white
    space; ``IT`` is the price-side label of 정보기술.  Matching is case-sensitive, so ``kodex 운송``
    stays distinct.  ``(?U)`` makes ``\\s`` cover Unicode white space such as the
    ideographic space and tabs.
    """
    s = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, r"(?U)^KODEX\s+", "")
    s = F.regexp_replace(s, r"(?U)^KRX\s+", "")
    s = F.regexp_replace(s, r"(?U)\s+", "")
    return F.when(s == "IT", "정보기술").otherwise(s)
