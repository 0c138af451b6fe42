"""hhreach: household audience analytics for advertising campaigns on Spark.

The library turns person-level demographics, versioned campaign metadata,
impression feeds and attributed sales into audience reports per demographic
segment.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans the whole job.
"""

from hhreach.params import RunParams

__all__ = ["RunParams"]
__version__ = "0.1.0"
