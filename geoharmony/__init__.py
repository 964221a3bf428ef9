"""geoharmony: Spark jobs that turn school, deprivation, postcode and boundary
files of England, Scotland and Wales into one validated, geolocated, map-ready
dataset.

Subpackages:

* ``functions`` - ``Column -> Column`` helpers (missing-value codes, number
  parsing, recodes, label formatting).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (joins, exact
  ranks and quantiles, reprojection, point-in-polygon join, quality checks).
* ``sources`` - readers for the raw inputs and the versioned bundle sink.
* ``plans`` - the national pipelines, the published tables and the
  reporting queries built from the operators.
* ``streaming`` - incremental variants for inputs that arrive as files.
"""

__version__ = "0.1.0"
