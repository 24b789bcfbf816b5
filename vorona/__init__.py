"""vorona: K-means clustering of numeric tables, built on Spark DataFrames.

The library prepares feature tables (strict numeric parsing, removal of null,
NaN and infinite rows, population standardisation, principal axes), fits
K-means with Lloyd's algorithm as one distributed aggregation per epoch, and
writes, compares and summarises the resulting labelings.  Only centroids and
small matrices are ever held on the Spark driver.

Sub-packages:

* ``sources``   - readers for tables, text point files and label folders
* ``functions`` - column expressions (finite checks, number pattern, formats)
* ``operators`` - reusable DataFrame operators (cleaning, positions, PCA,
  assignment, the Lloyd loop, labeling comparison, plotting views)
* ``sinks``     - CSV and Parquet writers for labels, points and centroids
* ``plans``     - whole jobs over the catalogue tables, one function each
* ``streaming`` - Structured Streaming jobs (prediction, daily counts, ingest)
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
